from __future__ import annotations

import time
from contextvars import ContextVar
from pathlib import Path
from threading import Barrier

import pytest

from tillhouse.session import IterativeCheckpoint, run_concurrently


def test_run_concurrently_propagates_context_and_preserves_result_order(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)
    tenant = ContextVar("tenant")

    def read_context(name: str) -> tuple:
        barrier.wait()
        return name, tenant.get(), sc.getLocalProperty("purpose")

    tenant.set("north")
    sc.setLocalProperty("purpose", "audit")
    try:
        results = run_concurrently(
            spark, lambda: read_context("first"), lambda: read_context("second")
        )
    finally:
        sc.setLocalProperty("purpose", None)

    assert results == [("first", "north", "audit"), ("second", "north", "audit")]


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    completed = []

    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )

    assert completed


def test_iterative_checkpoint_retains_only_latest_iteration(spark):
    checkpoint, df, checkpoint_dirs = IterativeCheckpoint(), spark.range(3), []
    for _ in range(3):
        df = checkpoint.replace(df.selectExpr("id * 2 AS id"))
        checkpoint_dirs.append(Path.from_uri(df.inputFiles()[0]).parent)

    assert [path.exists() for path in checkpoint_dirs] == [False, False, True]
    assert sorted(row.id for row in df.collect()) == [0, 8, 16]
