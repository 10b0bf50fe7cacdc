import os
import threading
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from leadloom import Tables
from leadloom.catalog import QUERIES
from leadloom.session import build_session
from leadloom.sources.schemas import TABLES, to_ddl
from tests import plain
from tests.odd_tables import write_edge_case_tables, write_tables
from tests.town import TOWN_TABLES

LOSSES = 12


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Results must not depend on the session time zone, even one with a half-hour offset.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _get_sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def town_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("town")
    write_tables(folder, TOWN_TABLES)
    return str(folder)


@pytest.fixture
def town(spark, town_dir) -> Tables:
    return Tables(spark, town_dir)


@pytest.fixture
def ask(spark, tmp_path_factory):
    """Run a catalog query against the town dataset, with optional table overrides."""

    def run_query(name, **overrides):
        folder = tmp_path_factory.mktemp("tables")
        write_tables(folder, TOWN_TABLES | overrides)
        return QUERIES[name](spark, str(folder))

    return run_query


@pytest.fixture
def table(spark):
    """Build an input table from dicts. Omitted columns are null."""

    def build_table(name: str, *rows: dict):
        columns = TABLES[name]
        assert all(row.keys() <= columns.keys() for row in rows)
        values = [tuple(row.get(column) for column in columns) for row in rows]
        return plain.create_df(spark, values, to_ddl(columns))

    return build_table


@pytest.fixture
def session_settings(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def most_moved(monkeypatch):
    """Track the largest row count of any single ``broadcast`` and ``shuffle`` in Parquet writes."""
    max_rows = {"broadcast": 0, "shuffle": 0}
    original_write = DataFrameWriter.parquet

    def write_with_metrics(writer, path):
        for name, metrics in plain.collect_plan_metrics(writer._df):
            if name == "BroadcastExchange":
                max_rows["broadcast"] = max(
                    max_rows["broadcast"], metrics["numOutputRows"]
                )
            max_rows["shuffle"] = max(
                max_rows["shuffle"], metrics.get("shuffleRecordsWritten", 0)
            )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_metrics)
    return max_rows


@pytest.fixture
def failing_cluster(spark):
    """Simulate executor loss by repeatedly dropping all shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        for _ in range(LOSSES):
            if stop_event.wait(0.4):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = threading.Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    yield spark
    stop_event.set()
    fault_injector.join()
