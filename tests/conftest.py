from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.support.datasets import Dataset, arrow_table
from tests.support.messy import MessyDataGenerator
from tillhouse.operators.ordering.slices import MIN_ROWS_SETTING
from tillhouse.session import build_session

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark():
    """Local SparkSession in a time zone with daylight saving time. Results must not depend on the time zone."""
    spark_conf = {
        "spark.driver.memory": "6g",
        # Test tables are too small to benefit from full JIT optimisation or large memory pages.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.stage.maxConsecutiveAttempts": "20",
        # Retain job and stage history because some tests check the input row counts of earlier stages.
        "spark.ui.retainedJobs": "100000",
        "spark.ui.retainedStages": "200000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def crowded_spark(spark):
    """SparkSession that treats small tables as large: hot keys are sliced and automatic broadcast joins are off."""
    session = spark.newSession()
    session.conf.set(MIN_ROWS_SETTING, "5")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "2k")
    return session


@pytest.fixture(scope="session")
def sample():
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy(spark, tmp_path_factory):
    return Dataset.write(
        tmp_path_factory.mktemp("messy"), **MessyDataGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return Dataset.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def table(spark):
    """Factory that builds a DataFrame for the named input table."""
    return lambda name, rows: spark.createDataFrame(arrow_table(name, rows))


@pytest.fixture
def folder(spark, tmp_path_factory):
    """Factory that writes the given tables to a new data directory and returns its path."""
    return lambda **tables: Dataset.write(
        tmp_path_factory.mktemp("data"), **tables
    ).path


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
