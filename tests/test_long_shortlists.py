"""Lead pull candidates are not broadcast via the driver, even when their files compress well."""

from pyspark.sql.functions import broadcast, col

from leadloom import Rules, Tables
from leadloom.plans import ledger
from tests import plain
from tests.town import BUDGET, INTENT_LEADS, TERRITORY_LEADS


def test_highly_compressible_candidates_are_not_broadcast(
    spark, town, town_dir, tmp_path, most_moved
):
    def add_contact_copies(df):
        copies = spark.range(1_000, 61_000).crossJoin(
            broadcast(df.where("contact_id = 12"))
        )
        return df.unionByName(copies.withColumn("contact_id", col("id")).drop("id"))

    overrides = {
        name: add_contact_copies(town[name]) for name in ("contacts", "profiles")
    }
    tables = Tables(spark, town_dir, **overrides)
    leads = ledger.run_regions(tables, str(tmp_path), rules=Rules(budget=BUDGET))
    assert plain.column(leads, "contact_id") == TERRITORY_LEADS + INTENT_LEADS
    assert most_moved["broadcast"] < 1_000
