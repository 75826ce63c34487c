"""Simulate executor failures that cause shuffle file loss."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

LOSSES = 8


@contextmanager
def losing_shuffle_files(spark, seconds_apart: float = 0.4) -> Iterator[None]:
    """Unregister all shuffle map outputs several times while the block runs."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def remove_shuffle_outputs():
        for _ in range(LOSSES):
            if not stop_event.wait(seconds_apart):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=remove_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
