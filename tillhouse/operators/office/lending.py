"""The lending library.

Books and members may be added more than once, but only the first record for a given ISBN or member id
is used for loans. There is no loan limit and no due date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.numbers import or_zero
from tillhouse.functions.text import empty_if_null
from tillhouse.operators.keyed import (
    first_per_key,
    last_per_key,
    select_distinct_requests,
    lookup_join,
    filter_by_kind,
    stacked,
)
from tillhouse.operators.ordering.chains import LINK, NEXT, find_preceding_links
from tillhouse.operators.ordering.numbering import list_in_arrival_order
from tillhouse.operators.ordering.replay import (
    BLOCK,
    POSITION,
    Blocks,
    ReplayRule,
    replay,
)
from tillhouse.operators.ordering.timeline import SkewAwareWindow
from tillhouse.session import checkpoint_to_parquet, saved


class LendingRule(ReplayRule):
    """A book can be borrowed only while it is available, and returned only by its ``holder``."""

    key = "isbn"
    state = {"holder": ("string", None)}

    def step(self, state: Column, event: Column) -> Column:
        is_borrow = event["kind"] == "borrow"
        member_id = event["member_id"]
        return (
            when(~event["both_exist"], self.decision("not_found", state))
            .when(
                is_borrow & state["holder"].isNull(),
                self.decision("borrowed", state, holder=member_id),
            )
            .when(is_borrow, self.decision("unavailable", state))
            .when(
                state["holder"] == member_id,
                self.decision("returned", state, holder=None),
            )
            .otherwise(self.decision("not_holder", state))
        )

    def open_blocks(self, blocks: Blocks) -> DataFrame:
        """Find the ``holder`` at the start of each block.

        A loan links to its member's next return, and an available book links to the next borrow by any member.
        """
        is_valid = col("both_exist")
        is_borrow = col("kind") == "borrow"
        position = col(POSITION)
        descending = [-col(POSITION)]
        requests = blocks.events.withColumn(
            "holder", when(is_borrow, col("member_id"))
        ).drop("seq")
        log = saved(
            stacked(blocks.starts.withColumn("member_id", col("holder")), requests)
        )
        by_member = SkewAwareWindow.of(log, [self.key, "member_id"], descending)
        with_next = saved(
            by_member.with_previous(
                "next_return", when(is_valid & ~is_borrow, position)
            ).rows
        )
        by_book = SkewAwareWindow.of(with_next, self.key, descending)
        with_next = by_book.with_previous(
            "next_borrow", when(is_valid & is_borrow, position)
        ).rows
        next_position = when(col("holder").isNull(), col("next_borrow")).otherwise(
            col("next_return")
        )
        links = with_next.select(
            self.key, POSITION, next_position.alias(NEXT), "holder"
        )
        return find_preceding_links(links, blocks).select(
            self.key, BLOCK, f"{LINK}.holder"
        )


LENDING_RULE = LendingRule()


def added_books(entries: DataFrame) -> DataFrame:
    """Return all added books, including additional copies of the same ISBN."""
    return select_distinct_requests(entries, "add_book", "isbn", "title", "author")


def added_members(entries: DataFrame) -> DataFrame:
    """Return all added members, including repeated member ids."""
    return select_distinct_requests(entries, "add_member", "member_id", "name")


def decide_loans(
    entries: DataFrame,
    books: DataFrame,
    members: DataFrame,
    loans: DataFrame | None = None,
) -> DataFrame:
    """Accept or reject each borrow and return, starting from any open ``loans``, and add the resulting ``holder``."""
    requests = filter_by_kind(entries, "borrow", "return").select(
        "seq", "kind", "isbn", "member_id"
    )
    joined = lookup_join(requests, _first_seq(books, "isbn", "book_seq"), "isbn")
    joined = lookup_join(
        joined, _first_seq(members, "member_id", "member_seq"), "member_id"
    )
    both_exist = (
        (col("book_seq") < col("seq")) & (col("member_seq") < col("seq"))
    ).eqNullSafe(True)
    checked = checkpoint_to_parquet(
        joined.select(*requests.columns, both_exist.alias("both_exist"))
    )
    return replay(checked, LENDING_RULE, loans).select(
        *requests.columns, "outcome", "holder"
    )


def open_loans(decisions: DataFrame, loans: DataFrame | None = None) -> DataFrame:
    """Return the loans still open after ``decisions``: ``isbn``, ``holder`` and the ``seq`` of the borrow."""
    changes = decisions.filter(col("outcome").isin("borrowed", "returned")).select(
        "isbn", "holder", "seq"
    )
    latest = last_per_key(changes, "isbn")
    if loans is not None:
        latest = loans.join(latest, "isbn", "left_anti").unionByName(latest)
    return latest.filter(col("holder").isNotNull())


def book_status(books: DataFrame, loans: DataFrame) -> DataFrame:
    """List all books in insertion order, with a ``status`` of ``Available`` or ``Borrowed``."""
    first_copies = _first_seq(books, "isbn", "seq")
    borrowed = first_copies.join(loans, "isbn", "left_semi").select(
        "seq", lit("Borrowed").alias("status")
    )
    numbered = list_in_arrival_order(
        books.join(borrowed, "seq", "left").fillna({"status": "Available"})
    )
    return numbered.select("seq", "position", "isbn", "title", "author", "status")


def member_loans(members: DataFrame, books: DataFrame, loans: DataFrame) -> DataFrame:
    """Return each member with their open loan count and the titles in borrowing order."""
    titles = first_per_key(books.select("seq", "isbn", "title"), "isbn").drop("seq")
    sorted_loans = sort_array(
        collect_list(struct("seq", empty_if_null("title").alias("title")))
    )
    loans_by_member = (
        loans.join(titles, "isbn")
        .groupBy(col("holder").alias("member_id"))
        .agg(
            count("*").alias("loans"),
            array_join(sorted_loans.title, " | ").alias("titles"),
        )
    )
    holders = loans_by_member.join(
        _first_seq(members, "member_id", "seq"), "member_id"
    ).drop("member_id")
    return members.join(holders, "seq", "left").select(
        "seq",
        "member_id",
        "name",
        or_zero("loans").alias("loans"),
        empty_if_null("titles").alias("titles"),
    )


def _first_seq(df: DataFrame, key: str, output_col: str) -> DataFrame:
    return df.groupBy(key).agg(F.min("seq").alias(output_col))
