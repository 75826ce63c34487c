"""Helpers for writing test datasets and reading their tables as plain Python rows."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.tables import SCHEMAS

LOG_TABLES = (
    "console_entries",
    "inventory_forms",
    "blog_requests",
    "auth_events",
    "shop_events",
    "shop_requests",
)
START = datetime(2025, 1, 1)


class Dataset:
    """A directory of input tables stored as Parquet files."""

    def __init__(self, folder: Path) -> None:
        self.path = str(folder)

    @classmethod
    def write(cls, folder: Path, **tables: list[dict]) -> Dataset:
        """Write all input tables. Omitted tables are empty, and missing fields are null."""
        folder.mkdir(parents=True, exist_ok=True)
        for name in SCHEMAS:
            pq.write_table(
                arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
            )
        return cls(folder)

    def dicts(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.path}/{name}.parquet").to_pylist()

    def rows(self, name: str, *kinds: str) -> list[SimpleNamespace]:
        """Return a table's rows, optionally filtered by ``kind``."""
        return [
            SimpleNamespace(**row)
            for row in self.dicts(name)
            if not kinds or row["kind"] in kinds
        ]

    def log(self, name: str, *kinds: str) -> list[SimpleNamespace]:
        """Return an event log's rows, deduplicated and sorted by ``seq``."""
        return sorted(
            {row.seq: row for row in self.rows(name, *kinds)}.values(),
            key=lambda row: row.seq,
        )

    def sql(self, query: str) -> list[dict]:
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.sql(
                    f"CREATE VIEW {name} AS SELECT * FROM '{self.path}/{name}.parquet'"
                )
            return connection.sql(query).to_arrow_table().to_pylist()

    def until(self, folder: Path, seq: int, file_id: int) -> Dataset:
        """Write a snapshot with event logs up to ``seq`` and stored files up to ``file_id``, inclusive."""
        tables = {name: self.dicts(name) for name in SCHEMAS}
        tables |= {
            name: [row for row in tables[name] if row["seq"] <= seq]
            for name in LOG_TABLES
        }
        tables["stored_files"] = [
            row for row in tables["stored_files"] if row["file_id"] <= file_id
        ]
        return Dataset.write(folder, **tables)

    def part(
        self, folder: Path, select_rows: Callable[[list[dict]], list[dict]]
    ) -> Dataset:
        """Write a copy with ``select_rows`` applied to each event log and all other tables unchanged."""
        tables = {name: self.dicts(name) for name in SCHEMAS}
        return Dataset.write(
            folder, **tables | {name: select_rows(tables[name]) for name in LOG_TABLES}
        )


@cache
def arrow_schema(name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    unknown_columns = {field for row in rows for field in row} - set(
        arrow_schema(name).names
    )
    assert not unknown_columns, f"{name} has no columns {unknown_columns}"
    return pa.Table.from_pylist(rows, arrow_schema(name))


def make_event_log(*events: dict) -> list[dict]:
    """Build event log rows with ``seq`` starting at 1 and timestamps one second apart, unless overridden."""
    return [
        {"seq": seq, "ts": START + timedelta(seconds=seq), **event}
        for seq, event in enumerate(events, 1)
    ]


def make_stored_files(kind: str, *contents: str) -> list[dict]:
    """Build ``stored_files`` rows of the given kind, with ``file_id`` starting at 1."""
    return [
        {"file_id": file_id, "kind": kind, "saved_at": START, "content": content}
        for file_id, content in enumerate(contents, 1)
    ]
