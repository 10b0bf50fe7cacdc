"""Streaming jobs produce the same result regardless of micro-batch boundaries and restarts."""

import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from leadloom import Tables
from leadloom.catalog import get_duckdb_sql
from leadloom.cli import STREAM_JOBS
from leadloom.sources.lasting import VersionedOutput
from leadloom.streaming.backfill import backfill
from leadloom.streaming.job import AggregationJob, read_stream
from leadloom.streaming.people import Matchback
from leadloom.streaming.responses import LatestProfiles
from leadloom.streaming.signals import IntentBursts
from tests import plain
from tests.odd_tables import write_table


def process_available_input(job, input_dir):
    stream = read_stream(
        job.tables.spark, job.source, str(input_dir), files_per_batch=1
    )
    job.start(stream).awaitTermination()


@pytest.fixture
def arrivals(tmp_path_factory):
    return tmp_path_factory.mktemp("arrivals")


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_job_recovers_from_crash_between_write_and_commit(
    spark, odd_dir, arrivals, tmp_path, monkeypatch, name
):
    job_class = STREAM_JOBS[name]
    tables = Tables(spark, odd_dir)
    monkeypatch.setattr(AggregationJob, "rollup_every", 2)
    rows = pq.read_table(tables.path(job_class.source)).to_pylist()
    random.Random(name).shuffle(rows)

    class CrashingJob(job_class):
        def absorb(self, batch, batch_id):
            super().absorb(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("power cut")

    for n in (0, 1):
        write_table(arrivals / f"{n}.parquet", job_class.source, rows[n::3])
    with pytest.raises(Exception, match="power cut"):
        process_available_input(CrashingJob(tables, str(tmp_path)), arrivals)

    write_table(arrivals / "2.parquet", job_class.source, rows[2::3])
    job = job_class(tables, str(tmp_path))
    process_available_input(job, arrivals)
    expected = plain.run_sql(odd_dir, get_duckdb_sql(f"stream_{name}"))
    assert plain.bag(job.result().toArrow()) == plain.bag(expected)
    if not isinstance(job, AggregationJob):
        job.publish()
    published = spark.read.parquet(
        VersionedOutput(spark, f"{tmp_path}/result").current()
    )
    assert plain.bag(published.toArrow()) == plain.bag(expected)


def test_stream_uses_rocksdb_state_store_without_modifying_caller_session(
    spark, arrivals
):
    config_key = "spark.sql.streaming.stateStore.providerClass"
    assert "RocksDB" in read_stream(
        spark, "contacts", str(arrivals)
    ).sparkSession.conf.get(config_key)
    assert "RocksDB" not in spark.conf.get(config_key)


def test_late_signal_merges_two_bursts(spark, arrivals, tmp_path):
    def ingest_signals(*hours):
        start = datetime(2022, 9, 1, tzinfo=UTC)
        signals = [
            dict(
                signal_id=int(h), company_id=1, published_at=start + timedelta(hours=h)
            )
            for h in hours
        ]
        write_table(arrivals / f"{hours[0]}.parquet", "intent_signals", signals)
        process_available_input(job, arrivals)
        return [
            count for _, count in plain.rows(job.result(), "started_at", "n_signals")
        ]

    job = IntentBursts(Tables(spark), str(tmp_path))
    assert job.result().isEmpty()
    assert ingest_signals(0, 144, 216.001) == [1, 1, 1]
    assert ingest_signals(72, 0) == [3, 1]


def test_new_and_suppressed_contacts_are_written_to_separate_tables(town, tmp_path):
    job = Matchback(town, str(tmp_path))
    backfill(job)
    assert job.new.finished() == {0, 1, 2}
    assert set(plain.column(job.new.read(), "status")) == {"new"}
    suppressed = plain.rows(job.suppressed.read(), "contact_id", "status")
    assert suppressed == [(21, "customer"), (31, "prospect")]


def test_backfill_streams_multi_file_table_in_place(spark, tmp_path):
    table_dir = tmp_path / "saved_responses.parquet"
    table_dir.mkdir()
    for n in range(3):
        error_response = dict(
            response_id=n, endpoint="enrich", status_code=502, body=f"<html>{n}</html>"
        )
        write_table(table_dir / f"{n}.parquet", "saved_responses", [error_response])
    job = LatestProfiles(Tables(spark, str(tmp_path)), f"{tmp_path}/job")
    assert backfill(job).isEmpty()
    assert plain.column(job.rejected.read(), "body") == [
        f"<html>{n}</html>" for n in range(3)
    ]
    assert str(table_dir) in (tmp_path / "job/checkpoint/sources/0/0").read_text()
