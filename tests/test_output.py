from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tests.support.compare import column
from tests.support.datasets import arrow_table
from tillhouse.session import CHECKPOINT_DIR, get_shared_dir
from tillhouse.sources import output as output_module
from tillhouse.sources.buckets import BUCKET_ROWS_SETTING
from tillhouse.sources.output import Output, append, replace, upsert


def ids(df):
    return sorted(row.id for row in df.collect())


def test_publish_updates_only_specified_tables(spark, out):
    Output(spark, out).publish(
        notes={"mark": 1},
        a=replace(spark.range(2)),
        b=append(spark.range(2)),
        c=replace(spark.range(1)),
    )
    Output(spark, out).publish(
        a=replace(spark.range(5, 6)), b=append(spark.range(5, 6))
    )

    output = Output(spark, out)
    assert [ids(output.read(name)) for name in output.tables] == [[5], [0, 1, 5], [0]]
    assert output.notes == {"mark": 1}
    assert output.get("missing") is None


def test_publish_is_atomic_when_a_table_write_fails(spark, out):
    output = Output(spark, out)
    output.publish(a=replace(spark.range(2)))
    failing_df = spark.range(1).select(
        raise_error("disk full").cast("bigint").alias("id")
    )

    with pytest.raises(PySparkException, match="disk full"):
        output.publish(a=replace(spark.range(9)), b=replace(failing_df))

    assert Output(spark, out).tables == ["a"]
    assert ids(Output(spark, out).read("a")) == [0, 1]


def test_stale_writer_fails_after_concurrent_commit(spark, out):
    stale_writer = Output(spark, out)
    concurrent_writer = Output(spark, out)
    concurrent_writer.publish(a=replace(spark.range(1)))
    with pytest.raises(FileExistsError):
        stale_writer.publish(a=replace(spark.range(9)))
    assert ids(Output(spark, out).read("a")) == [0]


def test_replacing_a_table_does_not_delete_files(spark, out):
    unrelated_file = Path(out, "a", "notes.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep me")
    output = Output(spark, out)
    output.publish(a=replace(spark.range(2)))
    previous_df = output.read("a")
    previous_paths = output.paths("a")

    output.publish(a=replace(previous_df.filter("id > 0")))

    assert (ids(previous_df), ids(output.read("a")), unrelated_file.read_text()) == (
        [0, 1],
        [1],
        "keep me",
    )
    assert output.superseded() == previous_paths


def test_upserts_keep_latest_row_and_are_compacted(spark, out, monkeypatch):
    monkeypatch.setattr(output_module, "MAX_UPSERT_PARTS", 2)
    output = Output(spark, out)
    for version in range(4):
        output.publish(
            a=upsert(
                spark.range(version, version + 2).withColumn("version", lit(version)),
                "id",
            )
        )

    assert sorted(output.read("a").collect()) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
    ]
    assert len(output.paths("a")) == 2
    assert sorted(output.read("a", keys=spark.range(2, 4)).collect()) == [
        (2, 2),
        (3, 3),
    ]


def test_compaction_skips_large_part_until_newer_parts_reach_similar_size(
    spark, out, monkeypatch
):
    monkeypatch.setattr(output_module, "MAX_UPSERT_PARTS", 3)
    output = Output(spark, out)
    expected = {}
    oldest_paths = []
    for version, num_rows in enumerate([50_000, 5, 4, 3, 2, 40_000, 1, 1]):
        df = spark.range(num_rows, numPartitions=1).select(
            lit(version).alias("version"), "id"
        )
        output.publish(a=upsert(df, "id"))
        expected |= dict.fromkeys(range(num_rows), version)
        oldest_paths.append(output.paths("a")[0])
        assert len(output.paths("a")) <= 3
        assert sorted(
            (key, row_version) for row_version, key in output.read("a").collect()
        ) == list(expected.items())
    assert len(set(oldest_paths[:6])) == 1 and oldest_paths[-1] != oldest_paths[0]


def test_parts_with_different_bucket_counts_are_read_and_compacted_together(
    spark, out, monkeypatch
):
    monkeypatch.setattr(output_module, "MAX_UPSERT_PARTS", 3)
    session, expected = spark.newSession(), {}
    session.conf.set(BUCKET_ROWS_SETTING, "50")
    output = Output(session, out)
    for version, num_rows in enumerate([400, 100, 10, 390]):
        output.publish(
            a=upsert(
                session.range(num_rows).withColumn("version", lit(version)),
                "id",
                at_most=num_rows,
            )
        )
        expected |= dict.fromkeys(range(num_rows), version)
        assert dict(output.read("a", keys=session.range(5, 500, 78)).collect()) == dict(
            [*expected.items()][5::78]
        )
    assert dict(output.read("a").collect()) == expected and len(output.paths("a")) == 1


def test_inputs_skips_log_files_recorded_by_previous_commits(spark, tmp_path, out):
    log_dir = tmp_path / "a b" / "auth_events.parquet"
    log_dir.mkdir(parents=True)

    def write_and_read_unprocessed(**files):
        for name, seqs in files.items():
            pq.write_table(
                arrow_table("auth_events", [{"seq": seq} for seq in seqs]),
                log_dir / f"{name}.parquet",
            )
        output = Output(spark, out)
        return output, column(*output.inputs(str(log_dir.parent), "auth_events"), "seq")

    assert write_and_read_unprocessed(first=[1])[1] == [1]
    for files, expected in [
        ({"second": [2]}, [1, 2]),
        ({}, []),
        ({"second": [2, 3], "third": [0]}, [0, 2, 3]),
    ]:
        output, seqs = write_and_read_unprocessed(**files)
        assert seqs == expected
        output.publish()


def test_temporary_output_uses_session_shared_dir(spark, tmp_path):
    get_shared_dir(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR, str(tmp_path))
    assert Path(Output(session).folder.root).parent == tmp_path


def test_shared_dir_must_be_configured_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
