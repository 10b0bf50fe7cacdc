"""Type 2 slowly changing dimension (SCD) history of each contact's vendor profile."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lead, max_by, struct

from leadloom.operators.profiles import UPDATED_FIELDS
from leadloom.sources.files import literal
from leadloom.sources.lasting import PartitionedTable, VersionedOutput, publish_table
from leadloom.sources.responses import RECENCY_COLUMNS, flatten_enrich_responses
from leadloom.sources.schemas import to_ddl
from leadloom.sources.scratch import materialize


def load_profile_history(responses: DataFrame, path: str) -> DataFrame:
    """Merge saved responses into the history at ``<path>/history`` and return the full history.

    A version is a run of consecutive observations of a contact with equal values. Late-arriving
    responses can split a version, so observations are stored too and versions are rebuilt for every
    contact in the batch. The load is idempotent, and rerunning it completes an interrupted load.
    """
    spark = responses.sparkSession
    valid_records = flatten_enrich_responses(responses).where("contact_id IS NOT NULL")
    batch = materialize(
        valid_records.select("contact_id", *RECENCY_COLUMNS, *UPDATED_FIELDS)
    )
    observations = PartitionedTable(
        spark, f"{path}/observations", to_ddl(dict(batch.dtypes))
    )
    new_observations = batch.join(
        observations.read(), ["response_id", "position"], "left_anti"
    )
    observations.add(new_observations, len(observations.finished()))

    history = _build_versions(
        observations.read().join(batch, "contact_id", "left_semi")
    )
    if previous_path := VersionedOutput(spark, f"{path}/history").current():
        unchanged = spark.read.parquet(literal(previous_path)).join(
            batch, "contact_id", "left_anti"
        )
        history = history.unionByName(unchanged)
    return publish_table(history, f"{path}/history")


def _build_versions(observations: DataFrame) -> DataFrame:
    time_window = Window.partitionBy("contact_id").orderBy("fetched_at")
    version_window = Window.partitionBy("contact_id").orderBy("version_no")
    has_changed = ~col("values").eqNullSafe(lag("values").over(time_window))
    return (
        observations.groupBy("contact_id", "fetched_at")
        .agg(max_by(struct(*UPDATED_FIELDS), struct(*RECENCY_COLUMNS)).alias("values"))
        .withColumn("changed", has_changed)
        .withColumn("version_no", count_if("changed").over(time_window).cast("int"))
        .groupBy("contact_id", "version_no", "values")
        .agg(F.min("fetched_at").alias("valid_from"), count("*").alias("n_seen"))
        .withColumn("valid_to", lead("valid_from").over(version_window))
        .select(
            "contact_id", "version_no", "valid_from", "valid_to", "values.*", "n_seen"
        )
    )
