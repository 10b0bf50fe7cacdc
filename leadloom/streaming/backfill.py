"""Backfill a streaming job from the historical data in its source table."""

import math

from pyspark.sql import DataFrame

from leadloom.operators.rows import estimate_parallelism
from leadloom.sources.scratch import scratch_folder
from leadloom.streaming.job import StreamJob, read_stream

DEFAULT_NUM_BATCHES = 3


def backfill(job: StreamJob, n_batches: int = DEFAULT_NUM_BATCHES) -> DataFrame:
    """Run a new job over its full source table in about ``n_batches`` batches; publish the result.

    Each micro-batch consists of whole files. A table with enough files is streamed in place;
    otherwise it is first rewritten as smaller files in the scratch folder.
    """
    spark = job.tables.spark
    folder = job.tables.path(job.source)
    source_df = job.tables[job.source]
    if len(source_df.inputFiles()) < n_batches:
        folder = scratch_folder(spark)
        rows_per_file = math.ceil(source_df.count() / n_batches)
        source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        source_df = spark.read.schema(source_df.schema).parquet(folder)
    stream = read_stream(
        spark, job.source, folder, round(len(source_df.inputFiles()) / n_batches)
    )
    # State store partitions are never coalesced, and each one writes files in every batch.
    stream.sparkSession.conf.set(
        "spark.sql.shuffle.partitions", estimate_parallelism(source_df)
    )
    job.start(stream).awaitTermination()
    return job.publish()
