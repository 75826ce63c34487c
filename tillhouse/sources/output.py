"""Job output storage with atomic multi-table commits.

Spark writes each table to a new subfolder (a part), then a small release manifest lists the parts that
make up each table. Readers use the latest release, so a job that fails midway leaves the previously
published tables intact. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillhouse.operators.keyed import (
    delete_by_key,
    last_per_key,
    prevent_broadcast,
    stacked,
)
from tillhouse.session import new_scratch_path, run_concurrently
from tillhouse.sources.buckets import (
    BUCKET_COLUMN,
    bucket_bits,
    bucket_pruning_filter,
    partition_into_buckets,
)
from tillhouse.sources.folders import Folder
from tillhouse.sources.tables import (
    find_changed_paths,
    is_log_table,
    read_table,
    list_table_files,
)

log = logging.getLogger(__name__)

RELEASES = "_releases"
PART_NAME = r"\d{6,}-[0-9a-f]{8}"

# An upserted table is compacted once it has this many parts. Compaction skips the oldest parts while each is more than
# ``SETTLED_FACTOR`` times the combined size of all later parts, so small batches do not rewrite a large table.
MAX_UPSERT_PARTS = 16
SETTLED_FACTOR = 2

# Spark's CSV defaults would trim fields, escape with backslashes and split records at quoted line breaks.
LOSSLESS_CSV = {
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and its read and write options."""

    name: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class TableChange:
    """A pending write to one table in a release; see :func:`replace`, :func:`append` and :func:`upsert`."""

    rows: DataFrame
    keeps_earlier: bool
    file_format: FileFormat = FileFormat()
    key: str | None = None
    partition_by: str | None = None
    at_most: int = 0


def replace(
    rows: DataFrame,
    file_format: FileFormat = FileFormat(),
    partition_by: str | None = None,
) -> TableChange:
    """Return a change that replaces the table with ``rows``, optionally partitioned by a column."""
    return TableChange(rows, False, file_format, partition_by=partition_by)


def append(rows: DataFrame, file_format: FileFormat = FileFormat()) -> TableChange:
    """Return a change that appends ``rows`` to the table."""
    return TableChange(rows, True, file_format)


def upsert(rows: DataFrame, key: str, at_most: int = 0) -> TableChange:
    """Return a change that upserts ``rows`` into the table, matching on non-null ``key`` values.

    Given ``at_most``, an upper bound on the row count, rows are bucketed so that small key lookups can prune buckets.
    """
    return TableChange(rows, True, key=key, at_most=at_most)


def indexed(rows: DataFrame, key: str) -> TableChange:
    """Return a change that replaces the table with ``rows``, bucketed by a non-unique key. Triggers a count."""
    return TableChange(rows, False, key=key, at_most=rows.count())


def mark_processed(rows: DataFrame, key: str = "seq") -> TableChange:
    """Record the keys of processed input rows so that :meth:`Output.unseen` skips them on later runs."""
    return append(rows.select(key).distinct())


class Output:
    """Read and publish tables under ``root``, or under a new scratch folder if ``root`` is None.

    Supports one writer at a time. Publishing fails if another writer has committed a release in the meantime.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.folder = Folder(spark, root or new_scratch_path(spark))
        self._release = {"number": 0, "tables": {}, "notes": {}}
        self._files_read: dict[str, TableChange] = {}
        if releases := self.folder.names(RELEASES):
            self._release = json.loads(
                self.folder.read_text(f"{RELEASES}/{releases[-1]}")
            )

    @property
    def tables(self) -> list[str]:
        """The names of the published tables."""
        return sorted(self._release["tables"])

    @property
    def notes(self) -> Mapping[str, Any]:
        """Small metadata values published with the tables, such as the highest ID assigned so far."""
        return self._release["notes"]

    def paths(self, name: str) -> list[str]:
        """Return the paths of a table's parts, oldest first."""
        return [
            self.folder.path(part) for part in self._release["tables"][name]["parts"]
        ]

    def superseded(self) -> list[str]:
        """Return the part paths this release does not reference. They are safe to delete while no job is writing."""
        return [
            self.folder.path(f"{name}/{part}")
            for name, table in self._release["tables"].items()
            for part in self.folder.names(name)
            if re.fullmatch(PART_NAME, part) and f"{name}/{part}" not in table["parts"]
        ]

    def get(self, name: str, default: DataFrame | None = None) -> DataFrame | None:
        """Read a table, or return ``default`` if it has not been published."""
        return self.read(name) if name in self.tables else default

    def read(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """Read a published table. For upserted or indexed tables, ``keys`` restricts the result to matching rows."""
        key = self._release["tables"][name]["key"]
        if key is None:
            return self._load(name, *self.paths(name))
        return _merge_latest_by_key(self._parts(name, keys), key).select(
            *self._schema(name).names
        )

    def versions(
        self, name: str, keys: DataFrame, has_many_keys: bool = False
    ) -> DataFrame:
        """Return an upserted table's rows for ``keys`` without deduplicating, so superseded versions may be included."""
        return stacked(*self._parts(name, keys, has_many_keys))

    def extend(self, name: str, rows: DataFrame, initial: DataFrame) -> TableChange:
        """Return a change that appends ``rows`` to a table, seeding it with ``initial`` on the first run."""
        return append(
            stacked(initial.limit(0) if name in self.tables else initial, rows)
        )

    def inputs(self, data_dir: str, *names: str) -> list[DataFrame]:
        """Read input tables. For log tables, read only the files added or modified since the last release.

        The next release records the files as read. Their rows may still duplicate earlier ones; see :meth:`unseen`.
        """
        return [
            (
                self._log(data_dir, name)
                if is_log_table(name)
                else read_table(self.spark, data_dir, name)
            )
            for name in names
        ]

    def unseen(
        self, rows: DataFrame, key: str = "seq", seen: str = "seen"
    ) -> DataFrame:
        """Return the input rows whose key is not yet recorded in the ``seen`` table.

        Unlike a high-water mark, this does not drop rows that arrive out of order.
        """
        if seen not in self.tables:
            return rows
        min_key = rows.agg(F.min(key)).first()[0]
        return rows.join(
            self.read(seen).filter(col(key) >= lit(min_key)), key, "left_anti"
        )

    def late(self, **new_requests: DataFrame) -> dict[str, TableChange]:
        """Return a change that appends to ``late`` the new requests with a ``seq`` below the highest already applied.

        Each keyword names the table holding the ``seq`` values already processed from that log.
        """
        max_seqs = {
            seen: self.read(seen).agg(F.max("seq")).scalar()
            for seen in new_requests
            if seen in self.tables
        }
        late_requests = [
            new_requests[seen]
            .filter(col("seq") < max_seq)
            .select("seq", lit(seen).alias("log"))
            for seen, max_seq in max_seqs.items()
        ]
        reason = lit("applied_after_later_requests")
        return (
            {
                "late": append(
                    stacked(*late_requests).distinct().withColumn("reason", reason)
                )
            }
            if late_requests
            else {}
        )

    def start_over(self, notes: Mapping[str, Any]) -> None:
        """Reset the store so that the next release starts with no tables and only the given ``notes``."""
        self._release = {
            "number": self._release["number"],
            "tables": {},
            "notes": dict(notes),
        }

    def publish(
        self, notes: Mapping[str, Any] | None = None, **changes: TableChange
    ) -> None:
        """Write the changed tables concurrently, then commit them atomically as a new release."""
        changes, self._files_read = changes | self._files_read, {}
        release_number = self._release["number"] + 1
        part = f"{release_number:06d}-{uuid.uuid4().hex[:8]}"
        table_entries = run_concurrently(
            self.spark,
            *(partial(self._write, name, part, changes[name]) for name in changes),
        )
        release = {
            "number": release_number,
            "tables": self._release["tables"] | dict(zip(changes, table_entries)),
            "notes": {**self.notes, **(notes or {})},
        }
        self.folder.create_text(
            f"{RELEASES}/{release_number:012d}.json", json.dumps(release)
        )
        self._release = release
        log.info(
            "Published release %d of %s: %s",
            release_number,
            self.folder.root,
            ", ".join(changes),
        )

    def _log(self, data_dir: str, name: str) -> DataFrame:
        files = list_table_files(self.spark, data_dir, name)
        known_files = self.get(f"files_{name}")
        self._files_read[f"files_{name}"] = replace(files)
        return read_table(
            self.spark,
            data_dir,
            name,
            None if known_files is None else find_changed_paths(files, known_files),
        )

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._release["tables"][name]["schema"])

    def _load(self, name: str, *paths: str, buckets: Column | None = None) -> DataFrame:
        table = self._release["tables"][name]
        schema = self._schema(name)
        read_schema = (
            schema
            if buckets is None
            else StructType([*schema]).add(BUCKET_COLUMN, "integer")
        )
        rows = self.spark.read.load(
            list(paths), table["format"], read_schema, **table["options"]
        )
        return (rows if buckets is None else rows.filter(buckets)).select(*schema.names)

    def _parts(
        self, name: str, keys: DataFrame | None, has_many_keys: bool = False
    ) -> list[DataFrame]:
        if keys is None:
            return [self._load(name, path) for path in self.paths(name)]
        table = self._release["tables"][name]
        bucket_filter = bucket_pruning_filter(keys, table["key"], table.get("bits", 0))
        lookup_keys = keys.select(table["key"]).distinct()
        parts = (
            self._load(name, path, buckets=bucket_filter) for path in self.paths(name)
        )
        return [
            part.join(
                prevent_broadcast(lookup_keys, has_many_keys), table["key"], "left_semi"
            )
            for part in parts
        ]

    def _settled_parts(self, parts: list[str]) -> list[str]:
        sizes = [self.folder.size(part) for part in parts]
        count = 0
        while count < len(parts) - 1 and sizes[count] > SETTLED_FACTOR * sum(
            sizes[count + 1 :]
        ):
            count += 1
        return parts[:count]

    def _write(self, name: str, part: str, change: TableChange) -> dict[str, Any]:
        rows = change.rows
        file_format = change.file_format
        partition_by = change.partition_by
        max_rows = change.at_most
        previous_entry = (
            self._release["tables"].get(name, {}) if change.keeps_earlier else {}
        )
        parts = previous_entry.get("parts", [])
        if change.key and len(parts) >= MAX_UPSERT_PARTS:
            parts = self._settled_parts(parts)
            parts_to_compact = [
                self._load(name, path) for path in self.paths(name)[len(parts) :]
            ]
            rows = _merge_latest_by_key([*parts_to_compact, rows], change.key)
            max_rows = max_rows and max_rows + stacked(*parts_to_compact).count()
        bits = bucket_bits(self.spark, max_rows)
        writer = (
            partition_into_buckets(rows, change.key, bits) if bits else rows
        ).write.options(**file_format.options)
        writer.save(
            self.folder.path(f"{name}/{part}"),
            file_format.name,
            partitionBy=BUCKET_COLUMN if bits else partition_by,
        )
        return {
            "parts": [*parts, f"{name}/{part}"],
            "schema": rows.schema.jsonValue(),
            "format": file_format.name,
            "options": dict(file_format.options),
            "key": change.key,
            "bits": max(bits, previous_entry.get("bits", 0)),
        }


def _merge_latest_by_key(parts: list[DataFrame], key: str) -> DataFrame:
    """Return each key's row from the latest part containing it. The first part, usually the largest, is only filtered."""
    base, *deltas = parts
    if not deltas:
        return base
    updates = stacked(
        *(part.withColumn("_part", lit(index)) for index, part in enumerate(deltas))
    )
    return delete_by_key(base, updates, key).unionByName(
        last_per_key(updates, key, "_part").drop("_part")
    )
