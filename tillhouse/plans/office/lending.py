"""Library lending jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.keyed import (
    key_lookup,
    select_distinct_requests,
    filter_by_kind,
    stacked,
)
from tillhouse.operators.office import lending
from tillhouse.session import checkpoint_to_parquet
from tillhouse.sources.output import Output, append, mark_processed, replace
from tillhouse.sources.tables import read_table


def library_loan_replay(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Register new ``books`` and ``members``, process borrow and return requests, and publish the open ``loans``."""
    output = Output(spark, out)
    (log,) = output.inputs(data_dir, "console_entries")
    entries = output.unseen(
        filter_by_kind(log, "add_book", "add_member", "borrow", "return")
    )
    new_books = lending.added_books(entries)
    new_members = lending.added_members(entries)
    loans = output.get("loans")
    all_books = stacked(new_books, output.get("books"))
    all_members = stacked(new_members, output.get("members"))
    decisions = checkpoint_to_parquet(
        lending.decide_loans(entries, all_books, all_members, loans)
    )
    output.publish(
        books=append(new_books),
        members=append(new_members),
        loans=replace(lending.open_loans(decisions, loans)),
        decisions=append(decisions),
        seen=mark_processed(entries),
        **output.late(seen=entries),
    )
    return output.read("decisions")


def library_book_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every book as available or borrowed after replaying the log."""
    books, _, loans = _replay_library(read_table(spark, data_dir, "console_entries"))
    return lending.book_status(books, loans)


def library_member_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every member with the titles they have on loan after replaying the log."""
    books, members, loans = _replay_library(
        read_table(spark, data_dir, "console_entries")
    )
    return lending.member_loans(members, books, loans)


def library_book_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich borrow and return requests with the book's title and author, flagging unmatched ISBNs."""
    entries = read_table(spark, data_dir, "console_entries")
    enriched = key_lookup(
        lending.added_books(entries),
        select_distinct_requests(entries, ["borrow", "return"], "kind", "isbn"),
        "isbn",
    )
    return enriched.select("seq", "kind", "isbn", "found", "title", "author")


def _replay_library(entries: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    books = lending.added_books(entries)
    members = lending.added_members(entries)
    return (
        books,
        members,
        lending.open_loans(lending.decide_loans(entries, books, members)),
    )
