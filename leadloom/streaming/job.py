"""Base classes for streaming jobs, covering the source, checkpointing and persisted output."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leadloom.rules import DEFAULT_RULES, Rules
from leadloom.sources.lasting import PartitionedTable, publish_table
from leadloom.sources.schemas import get_table_schema
from leadloom.sources.scratch import materialize, scratch_scope
from leadloom.sources.tables import Tables

# Deduplication state holds every id ever seen, which outgrows the default on-heap state store.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``, using the table's declared schema.

    The stream runs in a cloned session that keeps its state off-heap in RocksDB.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in _STATE_STORE_SETTINGS.items():
        session.conf.set(key, value)
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        session.readStream.schema(get_table_schema(table))
        .options(**options)
        .parquet(folder)
    )


class StreamJob(ABC):
    """Incrementally updates a result in ``folder`` as rows of the ``source`` table arrive.

    A new job on the same folder resumes from the checkpoint. Output is keyed by batch id, so
    writes are idempotent when Spark retries a batch after a failure.
    """

    source: str

    def __init__(self, tables: Tables, folder: str, rules: Rules = DEFAULT_RULES):
        self.tables = tables
        self.folder = folder
        self.rules = rules

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process all available data and stop, or trigger every ``interval``, e.g. "5 minutes"."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run on the stream itself, including all stateful ones."""
        return stream

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of the prepared stream and persist its output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all batches processed so far."""

    def publish(self) -> DataFrame:
        """Publish the current result as a new version of the plain table ``<folder>/result``."""
        return publish_table(self.result(), f"{self.folder}/result")

    def table(self, name: str, schema: str) -> PartitionedTable:
        """Return a persistent table in this job's folder."""
        return PartitionedTable(self.tables.spark, f"{self.folder}/{name}", schema)

    def detach(self, batch: DataFrame) -> DataFrame:
        """Materialize a stateful operator's micro-batch in the main session so it is safe to join.

        The operator must run exactly once and to completion, which a join doesn't guarantee. The
        streaming session also lacks adaptive query execution, so it would not split skewed keys.
        """
        return materialize(batch, self.tables.spark)

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.tables.spark):
            self.absorb(batch, batch_id)


class AggregationJob(StreamJob):
    """A job that maintains per-key partial aggregates, which can be merged in any order.

    Late rows therefore need no watermark and are never dropped. Each batch writes only its own
    aggregates, which are merged on read, so update cost scales with the batch, not the table.
    Every ``rollup_every``-th batch also compacts all earlier ones to keep reads cheap, and
    publishes the result.
    """

    schema: str
    rollup_every = 50

    @abstractmethod
    def summarize(self, batch: DataFrame) -> DataFrame:
        """Map each row of a batch to a single-row partial aggregate matching ``schema``."""

    @abstractmethod
    def merge(self, aggregates: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key, also matching ``schema``."""

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        aggregates = self.summarize(batch)
        is_rollup = batch_id > 0 and batch_id % self.rollup_every == 0
        if is_rollup:
            aggregates = aggregates.unionByName(self._stored_up_to(batch_id - 1))
        self._summaries.add(self.merge(aggregates), batch_id)
        if is_rollup:
            self.publish()

    def result(self) -> DataFrame:
        return self.merge(
            self._stored_up_to(max(self._summaries.finished(), default=-1))
        )

    @cached_property
    def _summaries(self) -> PartitionedTable:
        return self.table("summaries", self.schema)

    def _stored_up_to(self, batch_id: int) -> DataFrame:
        last_rollup = max(batch_id - batch_id % self.rollup_every, 0)
        return self._summaries.read(range(last_rollup, batch_id + 1))
