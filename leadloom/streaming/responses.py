"""Streaming jobs for vendor API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.profiles import UPDATED_FIELDS, get_latest_records
from leadloom.sources import responses
from leadloom.sources.lasting import PartitionedTable
from leadloom.sources.schemas import PROFILE_FIELDS, to_ddl, get_table_schema
from leadloom.streaming.job import AggregationJob


class LatestProfiles(AggregationJob):
    """Keeps the latest enrichment record for each contact and quarantines rejected responses."""

    source = "saved_responses"
    schema = (
        "contact_id bigint, fetched_at timestamp, response_id bigint, position int,"
        f" {to_ddl({name: PROFILE_FIELDS[name] for name in UPDATED_FIELDS})}, n_versions bigint"
    )

    @property
    def rejected(self) -> PartitionedTable:
        """The dead-letter table of rejected responses, including their bodies."""
        return self.table("rejected", get_table_schema(self.source))

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        self.rejected.add(responses.get_rejected_responses(batch), batch_id)
        super().absorb(batch, batch_id)

    def summarize(self, batch: DataFrame) -> DataFrame:
        profiles = responses.flatten_enrich_responses(batch).where(
            "contact_id IS NOT NULL"
        )
        return profiles.selectExpr(
            "contact_id", *responses.RECENCY_COLUMNS, *UPDATED_FIELDS, "1 AS n_versions"
        )

    def merge(self, aggregates: DataFrame) -> DataFrame:
        return get_latest_records(
            aggregates, ["contact_id"], n_versions=F.sum("n_versions")
        )

    def result(self) -> DataFrame:
        columns = (
            "contact_id",
            "response_id",
            "fetched_at",
            *UPDATED_FIELDS,
            "n_versions",
        )
        return super().result().select(*columns)


class ResponseHealth(AggregationJob):
    """Counts API calls, their outcomes, expired logins and records per UTC hour and endpoint."""

    source = "saved_responses"
    _counted = {
        "n_calls": "1",
        "n_ok": f"outcome = '{responses.OK}'",
        "n_past_last_page": f"outcome = '{responses.PAST_LAST_PAGE}'",
        "n_rejected": f"outcome = '{responses.REJECTED}'",
        "n_expired": "status_code <=> 401",
        "n_records": "n_records",
    }
    schema = f"hour_start timestamp, endpoint string, {to_ddl(dict.fromkeys(_counted, 'bigint'))}"

    def summarize(self, batch: DataFrame) -> DataFrame:
        # Truncating epoch seconds gives UTC hours regardless of the session time zone.
        epoch_seconds = "unix_seconds(fetched_at)"
        return responses.classify_responses(batch).selectExpr(
            f"timestamp_seconds({epoch_seconds} - pmod({epoch_seconds}, 3600)) AS hour_start",
            "endpoint",
            *(f"int({expr}) AS {name}" for name, expr in self._counted.items()),
        )

    def merge(self, aggregates: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in self._counted)
        return aggregates.groupBy("hour_start", "endpoint").agg(*totals)
