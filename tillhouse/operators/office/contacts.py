"""The contact book. Names are matched exactly, and adding an existing name overwrites its phone number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.operators.keyed import (
    keyed_upsert,
    select_distinct_requests,
    filter_by_kind,
)
from tillhouse.operators.ordering.numbering import with_row_numbers
from tillhouse.operators.ordering.timeline import as_of


def upsert_contacts(entries: DataFrame, contacts: DataFrame | None = None) -> DataFrame:
    """Upsert the ``add_contact`` entries into ``contacts``, keyed by name."""
    return keyed_upsert(
        select_distinct_requests(entries, "add_contact", "name", "phone"),
        "name",
        contacts,
    )


def list_contacts(contacts: DataFrame) -> DataFrame:
    """Return the contacts with their ``position`` in insertion order."""
    return with_row_numbers(contacts.drop("last_seq"), ["first_seq"]).select(
        "name", "phone", "writes", "position"
    )


def answer_searches(entries: DataFrame) -> DataFrame:
    """Look up the contact for each search, as of that search's ``seq``."""
    searches = filter_by_kind(entries, "find_contact").select("seq", "name")
    updates = filter_by_kind(entries, "add_contact").select("seq", "name", "phone")
    return as_of(searches, updates, "name", "contact").select(
        "seq", "name", col("contact").isNotNull().alias("found"), "contact.phone"
    )
