"""Stream a stored table and publish each micro-batch exactly once.

Spark assigns only whole files to a micro-batch, ordered by modification time. A table's source files are unordered and
may be any size, so each run stages the rows and columns its job needs from new or modified files into files of bounded
size. A single query then ingests the staged files, a few per trigger.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from math import ceil
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.ordering.slices import min_rows
from tillhouse.session import checkpoint_to_parquet
from tillhouse.sources.output import TableChange, Output, replace
from tillhouse.sources.tables import (
    FILE_VERSION_COLUMNS,
    find_changed_paths,
    is_log_table,
    read_table,
    list_table_files,
)

log = logging.getLogger(__name__)

# Minimum number of micro-batches for new rows. More are used if a batch would exceed one full file per core.
BATCHES = 3
MAX_FILE_ROWS = 2_000_000

# Metadata key for the average spacing between the ``seq`` values of a stream's requests.
SEQ_GAP = "seq_gap"

StreamJob = Callable[[DataFrame], DataStreamWriter]


@dataclass(frozen=True)
class Batch:
    """A micro-batch's ``rows``, the current ``output``, and the metadata (``notes``) to publish with its changes."""

    rows: DataFrame
    output: Output
    notes: dict[str, Any] = field(default_factory=dict)


def build_batch_writer(
    stream: DataFrame,
    output: Output,
    changes: Callable[[Batch], dict[str, TableChange]],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build an idempotent writer that publishes each micro-batch's ``changes`` together with its batch ID.

    After a failure, Spark replays the last batch. If that batch was already published, it is
    written to the no-op sink so that the stream's own state catches up.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > output.notes.get("batch", -1):
            # The union moves the batch out of the stream's session, where adaptive query execution may be disabled.
            batch = Batch(
                output.spark.createDataFrame([], batch_df.schema)
                .limit(0)
                .union(checkpoint_to_parquet(batch_df)),
                output,
            )
            table_changes = changes(batch)
            output.publish(notes={**batch.notes, "batch": batch_id}, **table_changes)
        else:
            batch_df.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(publish_batch)
    return writer.option(
        "checkpointLocation", output.folder.path(f"{_get_feed_name(output)}/checkpoint")
    )


def process_table_incrementally(
    output: Output,
    data_dir: str,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
    job: StreamJob,
    batches: int = BATCHES,
    in_order: bool = False,
) -> None:
    """Apply ``transform`` to a table's new and modified files, then run ``job``, in ``seq`` order if ``in_order``.

    Log requests are deduplicated, so a rewritten log file is simply reprocessed. Rows of other tables cannot be
    deduplicated or retracted, so a modified or deleted file triggers a full refresh of the stream.
    """
    spark = output.spark
    files = list_table_files(output.spark, data_dir, name)
    _move_staged_to_inbox(output)
    known_files = output.get("files")
    if (
        known_files is not None
        and not is_log_table(name)
        and not known_files.join(files, FILE_VERSION_COLUMNS, "left_anti").isEmpty()
    ):
        log.warning(
            "Files of %s have been rewritten; %s is built anew",
            name,
            output.folder.root,
        )
        output.start_over({"feed": f"feed-{uuid.uuid4().hex}"})
        known_files = None
    changed_paths = (
        None if known_files is None else find_changed_paths(files, known_files)
    )
    df = transform(read_table(spark, data_dir, name, changed_paths))
    if changed_paths != []:
        output.publish(
            notes=_stage_rows(df, output, batches, in_order), files=replace(files)
        )
        _move_staged_to_inbox(output)

    # With the default maxFileAge, Spark would skip a staged file that has been pending for a week.
    reader = spark.readStream.options(
        maxFilesPerTrigger=output.notes["files_per_batch"], maxFileAge="36500d"
    )
    stream = reader.schema(df.schema).parquet(
        output.folder.path(f"{_get_feed_name(output)}/inbox")
    )
    job(stream).trigger(availableNow=True).start().awaitTermination()


def _get_feed_name(output: Output) -> str:
    return output.notes.get("feed", "feed")


def _stage_rows(
    df: DataFrame, output: Output, batches: int, in_order: bool
) -> dict[str, Any]:
    """Stage the rows in a single write as files of roughly equal size, and return the staging metadata."""
    seq = col("seq").cast("double") if "seq" in df.columns else lit(0)
    row_count, seq_range = df.agg(count("*"), F.max(seq) - F.min(seq)).first()
    parallelism = output.spark.sparkContext.defaultParallelism
    batches = max(batches, ceil(row_count / (parallelism * MAX_FILE_ROWS)))
    file_count = batches * min(
        parallelism, max(1, row_count // (batches * min_rows(df)))
    )
    staging_dir = f"{_get_feed_name(output)}/staged-{uuid.uuid4().hex}"
    if in_order:
        df.repartitionByRange(file_count, "seq").write.parquet(
            output.folder.path(staging_dir)
        )
    else:
        df.write.option("maxRecordsPerFile", ceil(row_count / file_count)).parquet(
            output.folder.path(staging_dir)
        )
    metadata = {
        "staged": staging_dir,
        "files_per_batch": max(1, len(output.folder.names(staging_dir)) // batches),
    }
    return (
        metadata | {SEQ_GAP: output.notes.get(SEQ_GAP, ceil(seq_range / row_count))}
        if seq_range
        else metadata
    )


def _move_staged_to_inbox(output: Output) -> None:
    """Move the latest staged files to the inbox with increasing modification times. No query runs concurrently."""
    folder = output.folder
    staging_dir = output.notes.get("staged")
    mtime_ms = 0
    for name in folder.parts(staging_dir) if staging_dir else ():
        mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
        folder.set_time(f"{staging_dir}/{name}", mtime_ms)
        folder.move(f"{staging_dir}/{name}", f"{_get_feed_name(output)}/inbox/{name}")
