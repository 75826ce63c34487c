"""Jobs for contacts, grades and weather readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.keyed import filter_by_outcome, filter_by_kind, refused
from tillhouse.operators.office import contacts, grades
from tillhouse.session import checkpoint_to_parquet
from tillhouse.sources.delivered import load_delivered_files
from tillhouse.sources.output import Output, mark_processed, replace
from tillhouse.sources.tables import read_table
from tillhouse.sources.weather import parse_weather_readings


def contact_book_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert new entries into ``contacts`` by name, keeping the latest phone number and original insertion order."""
    output = Output(spark, out)
    new_entries = output.unseen(
        filter_by_kind(*output.inputs(data_dir, "console_entries"), "add_contact")
    )
    output.publish(
        contacts=replace(contacts.upsert_contacts(new_entries, output.get("contacts"))),
        seen=mark_processed(new_entries),
    )
    return contacts.list_contacts(output.read("contacts"))


def contact_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a point-in-time lookup for each logged contact search."""
    return contacts.answer_searches(read_table(spark, data_dir, "console_entries"))


def grade_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a grade to each submitted mark, in entry order."""
    return grades.grade_sheet(read_table(spark, data_dir, "console_entries"))


def weather_response_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None, path: str | None = None
) -> DataFrame:
    """Flatten stored weather responses into ``readings`` and write failures to ``quarantine``."""
    responses = checkpoint_to_parquet(
        parse_weather_readings(load_delivered_files(spark, data_dir, "weather", path))
    )
    Output(spark, out).publish(
        readings=replace(filter_by_outcome(responses, "ok")),
        quarantine=replace(refused(responses, "ok").select("file_id", "reason")),
    )
    return responses
