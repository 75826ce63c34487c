"""Visibility of scheduled drafts when request timestamps may be out of order.

A draft is visible to a request if it precedes it in both ``seq`` and time. Scheduled times are ranked chronologically.
A scheduled time is *settled* once a request and all later requests have reached it; from then on, its drafts are
listed like published posts. The unsettled times that a request has reached form a contiguous range of ranks, which is
empty unless a later request has an earlier timestamp. That range decomposes into a few *time buckets*, the nodes of a
segment tree over the ranks.

Each draft is therefore assigned to at most one bucket per tree level, and each request reads at most two per level,
regardless of how often timestamps go backwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    when,
)

from tillhouse.functions.numbers import or_zero
from tillhouse.operators.keyed import lookup_join, stacked
from tillhouse.operators.ordering.timeline import SkewAwareWindow
from tillhouse.session import saved

TIME_BUCKET = "shelf"

# The bucket read by every request. Any other bucket's ID is twice the midpoint of its range, so it is positive.
SETTLED_BUCKET = 0


class ScheduleBuckets:
    """Assigns time buckets to requests (``seq``, ``ts``, ``term``) and post versions with a nullable ``due`` time."""

    def __init__(self, requests: DataFrame, versions: DataFrame) -> None:
        is_schedule = col("seq").isNull()
        due_count = col("passed")
        settled_count = col("settled")
        schedules = versions.select(col("due").alias("ts")).dropna().distinct()
        time_window = SkewAwareWindow.of(
            stacked(requests, schedules), [], ["ts", "seq"]
        )
        timeline = saved(time_window.with_total("passed", is_schedule.cast("int")).rows)
        reverse_window = SkewAwareWindow.of(
            timeline.filter(~is_schedule), [], [bitwise_not("seq")]
        ).with_lowest("settled", due_count)
        self._asked = saved(
            reverse_window.rows.withColumn("settled", least(settled_count, due_count))
        )
        self._levels = range(
            (
                self._asked.agg(F.max(due_count - settled_count)).first()[0] or 0
            ).bit_length()
        )

        settled_increases = (
            SkewAwareWindow.of(self._asked, [])
            .with_previous("before", settled_count)
            .rows.filter(settled_count > or_zero("before"))
        )
        newly_settled_ranks = explode(
            sequence(or_zero("before") + 1, settled_count)
        ).alias("passed")
        settled_seqs = settled_increases.select(
            col("seq").alias("settled_seq"), newly_settled_ranks
        )
        ranked_schedules = timeline.filter(is_schedule).select(
            col("ts").alias("due"), "passed"
        )
        self._schedules = saved(ranked_schedules.join(settled_seqs, "passed", "left"))

    @property
    def requests(self) -> DataFrame:
        """One row per request and ``TIME_BUCKET`` that it reads."""
        buckets = [lit(SETTLED_BUCKET)]
        for level in self._levels:
            start = -shiftright(-col("settled"), level)
            end = shiftright("passed", level)
            buckets.append(
                when((start < end) & (start % 2 == 1), _time_bucket_id(level, start))
            )
            buckets.append(
                when((start < end) & (end % 2 == 1), _time_bucket_id(level, end - 1))
            )
        return self._asked.withColumn(
            TIME_BUCKET, explode(array(*buckets).cast("array<bigint>"))
        ).dropna(subset=TIME_BUCKET)

    def stocked(self, versions: DataFrame) -> DataFrame:
        """Replicate each matched version to every ``TIME_BUCKET`` that contains it and is read for its ``term``."""
        joined = lookup_join(versions, self._schedules, "due")
        is_published = col("due").isNull()
        settled = joined.filter(
            is_published | col("settled_seq").isNotNull()
        ).withColumns(
            {
                "seq": greatest("seq", "settled_seq"),
                TIME_BUCKET: lit(SETTLED_BUCKET).cast("bigint"),
            }
        )
        ancestor_buckets = array(
            *(
                _time_bucket_id(level, shiftright(col("passed") - 1, level))
                for level in self._levels
            )
        )
        candidates = joined.filter(~is_published).withColumn(
            TIME_BUCKET, explode(ancestor_buckets.cast("array<bigint>"))
        )
        requested_buckets = self.requests.select("term", TIME_BUCKET).distinct()
        unsettled = (
            lookup_join(
                candidates, requested_buckets, ["term", TIME_BUCKET], "left_semi"
            )
            if self._levels
            else None
        )
        return stacked(
            settled.filter(col("end_seq").isNull() | (col("seq") < col("end_seq"))),
            unsettled,
        )


def _time_bucket_id(level: int, node_index: Column) -> Column:
    return shiftleft(2 * node_index + 1, level)
