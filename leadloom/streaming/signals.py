"""Streaming jobs for buying-intent signals.

The vendor may redeliver a signal at any time, so these jobs deduplicate without a watermark and
keep every signal id in Spark's state store.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, unix_date, unix_micros, when

from leadloom.operators.intent import (
    build_company_routes,
    deduplicate_signals,
    is_strong_signal,
    qualifying_signals,
)
from leadloom.operators.quotas import INTENT
from leadloom.plans.pull import LeadPull
from leadloom.rules import DEFAULT_RULES, Rules
from leadloom.session import run_in_parallel
from leadloom.sources.schemas import to_ddl
from leadloom.sources.scratch import materialize
from leadloom.sources.tables import Tables
from leadloom.streaming.job import StreamJob, AggregationJob

_MICROS_PER_HOUR = 3_600_000_000


class SignalRouting(StreamJob):
    """Emits an alert for every intent request that a qualifying signal matches.

    The company-to-request mapping is precomputed at startup, so each batch needs only one join.
    """

    source = "intent_signals"
    columns = {
        "branch_id": "bigint",
        "target_id": "bigint",
        "signal_id": "bigint",
        "company_id": "bigint",
        "signal_score": "int",
        "signal_date": "date",
    }

    def __init__(self, tables: Tables, folder: str, rules: Rules = DEFAULT_RULES):
        super().__init__(tables, folder, rules)
        pull = LeadPull(tables, rules, [INTENT])
        requests, reach = run_in_parallel(
            tables.spark, lambda: pull.requests, lambda: pull.reach
        )
        self._routes = materialize(
            build_company_routes(requests, tables.companies, reach, rules)
        )
        self._alerts = self.table("alerts", to_ddl(self.columns))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return qualifying_signals(stream, self.rules)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        routed_df = self.detach(batch).join(self._routes, "company_id")
        self._alerts.add(routed_df.select(*self.columns), batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read()


class DailyTopicCounts(AggregationJob):
    """Counts total, strong and late signals per day and topic."""

    source = "intent_signals"
    schema = (
        "signal_date date, topic string,"
        " n_signals bigint, n_strong bigint, n_late bigint, best_score int"
    )
    late_after_days = 3

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_signals(
            stream.where("signal_date IS NOT NULL AND topic IS NOT NULL")
        )

    def summarize(self, batch: DataFrame) -> DataFrame:
        # Epoch arithmetic gives UTC days regardless of the session time zone.
        cutoff_day = unix_date("signal_date") + self.late_after_days
        is_late = unix_micros("published_at") >= cutoff_day * (24 * _MICROS_PER_HOUR)
        return batch.select(
            "signal_date",
            "topic",
            lit(1).alias("n_signals"),
            when(is_strong_signal(self.rules), 1).otherwise(0).alias("n_strong"),
            is_late.cast("int").alias("n_late"),
            col("signal_score").alias("best_score"),
        )

    def merge(self, aggregates: DataFrame) -> DataFrame:
        totals = (
            F.sum(name).alias(name) for name in ("n_signals", "n_strong", "n_late")
        )
        best_score = F.max("best_score").alias("best_score")
        return aggregates.groupBy("signal_date", "topic").agg(*totals, best_score)


class IntentBursts(AggregationJob):
    """Sessionizes each company's signals into bursts, split at gaps longer than ``gap_hours``.

    Signals are assigned to tumbling windows (slots) as long as the gap, so all signals in a slot
    belong to the same burst. Only one aggregate per company and slot is stored, and adjacent slots
    are merged on read. A late signal can therefore still merge two bursts, and even the busiest
    company has only one row per slot.
    """

    source = "intent_signals"
    schema = (
        "company_id bigint, slot bigint,"
        " started_at timestamp, ended_at timestamp, n_signals bigint, best_score int"
    )
    gap_hours = 72

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_signals(stream.where("company_id IS NOT NULL"))

    def summarize(self, batch: DataFrame) -> DataFrame:
        epoch_micros = "unix_micros(published_at)"
        return batch.selectExpr(
            "company_id",
            f"{epoch_micros} - pmod({epoch_micros}, {self.gap_hours * _MICROS_PER_HOUR}) AS slot",
            "published_at AS started_at",
            "published_at AS ended_at",
            "1 AS n_signals",
            "signal_score AS best_score",
        )

    def merge(self, aggregates: DataFrame) -> DataFrame:
        return self._span(aggregates, "slot")

    def result(self) -> DataFrame:
        window = Window.partitionBy("company_id").orderBy("slot")
        gap = unix_micros("started_at") - unix_micros(lag("ended_at").over(window))
        slots = (
            super()
            .result()
            .withColumn("is_new", gap > self.gap_hours * _MICROS_PER_HOUR)
        )
        sessionized_df = slots.withColumn("burst", count_if("is_new").over(window))
        return self._span(sessionized_df, "burst").drop("burst")

    @staticmethod
    def _span(aggregates: DataFrame, key: str) -> DataFrame:
        return aggregates.groupBy("company_id", key).agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_signals").alias("n_signals"),
            F.max("best_score").alias("best_score"),
        )
