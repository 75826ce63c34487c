"""The grade sheet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillhouse.functions.numbers import read_integer
from tillhouse.operators.keyed import select_distinct_requests
from tillhouse.operators.ordering.numbering import list_in_arrival_order

# (minimum marks, grade, comment) for each passing band. Marks below every minimum get the failing band.
PASSING_BANDS = [
    (90, "A+", "Excellent"),
    (75, "A", "Very Good"),
    (60, "B", "Good"),
    (40, "C", "Needs Improvement"),
]
FAILING_BAND = ("F", "Failed")


def with_grades(scores: DataFrame) -> DataFrame:
    """Add the ``grade`` and ``comment`` for ``marks``. Marks outside 0 to 100 are graded too."""
    marks = col("marks")
    passing_cases = [
        when(marks >= min_marks, _band(grade, comment))
        for min_marks, grade, comment in PASSING_BANDS
    ]
    band = coalesce(*passing_cases, when(marks.isNotNull(), _band(*FAILING_BAND)))
    return scores.withColumns({"grade": band.grade, "comment": band.comment})


def grade_sheet(entries: DataFrame) -> DataFrame:
    """Grade each marks entry, numbered in arrival order. Rows with unparseable marks are kept with a null grade."""
    scores = select_distinct_requests(
        entries, "add_marks", "name", read_integer("marks").alias("marks")
    )
    return with_grades(
        list_in_arrival_order(scores).select("seq", "position", "name", "marks")
    )


def _band(grade: str, comment: str) -> Column:
    return struct(lit(grade).alias("grade"), lit(comment).alias("comment"))
