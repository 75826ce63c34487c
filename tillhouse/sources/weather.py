"""Flatten stored weather API responses into readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, get, greatest, inline_outer, when

from tillhouse.functions.json_text import (
    as_integer,
    as_number,
    fields,
    is_present,
    nested_elements,
    parse,
    whole_object,
)
from tillhouse.functions.text import title_case
from tillhouse.operators.keyed import nullify_unless_outcome

HTTP_OK = 200


def parse_weather_readings(files: DataFrame) -> DataFrame:
    """Parse each response into one row: ``ok`` with a reading, or ``malformed``, ``not_found`` or ``incomplete``."""
    json_objects = files.select(
        "file_id", whole_object(col("content")).alias("content")
    )
    response = fields(
        col("content"), "cod variant, name string", "sys", "main", "weather"
    )
    responses = json_objects.select("file_id", inline_outer(array(response)))
    parsed = responses.withColumn(
        "main", parse("main", "temp variant, humidity variant")
    )
    first_condition = get(nested_elements(col("weather")), 0)
    output_columns = {
        "city": col("name"),
        "country": parse("sys", "country string").country,
        "temperature": as_number(col("main.temp")),
        "humidity": as_integer(col("main.humidity")),
        "condition": title_case(
            parse(first_condition, "description string").description
        ),
    }
    status_code = col("cod")
    outcome = (
        when(~is_present(status_code), "malformed")
        .when(~as_number(status_code).eqNullSafe(HTTP_OK), "not_found")
        .when(greatest(*(col(name).isNull() for name in output_columns)), "incomplete")
        .otherwise("ok")
    )
    readings = parsed.withColumns(output_columns).withColumn("outcome", outcome)
    return nullify_unless_outcome(
        readings, "ok", {name: col(name) for name in output_columns}
    ).select("file_id", "outcome", *output_columns)
