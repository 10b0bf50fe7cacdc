"""Command-line interface: ``python -m leadloom <command> --data DIR --output DIR``."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from leadloom.catalog import QUERIES
from leadloom.errors import InputError
from leadloom.operators.quotas import PULL_TYPES
from leadloom.plans import ledger, upkeep
from leadloom.plans.accounts import deliver_account_list
from leadloom.plans.branch import run_branch_pull
from leadloom.plans.history import load_profile_history
from leadloom.plans.monthly import run_monthly_pull
from leadloom.plans.pull import LeadPull
from leadloom.plans.refresh import refresh_leads
from leadloom.plans.saved import run_saved_response_pull
from leadloom.plans.upload import upload_leads
from leadloom.plans.validation import validate_inputs
from leadloom.rules import DEFAULT_RULES, Rules, read_rules
from leadloom.session import build_session
from leadloom.sources.csv_files import write_leads_csv
from leadloom.sources.lasting import publish_table
from leadloom.sources.scratch import scratch_scope
from leadloom.sources.sheets import CODES_HEADER
from leadloom.sources.store import (
    KEYS,
    StoredTables,
    build_store,
    open_tables,
    update_store,
)
from leadloom.sources.tables import Tables
from leadloom.streaming.job import read_stream
from leadloom.streaming.people import CompanyBestContact, Matchback
from leadloom.streaming.responses import LatestProfiles, ResponseHealth
from leadloom.streaming.signals import DailyTopicCounts, IntentBursts, SignalRouting

STREAM_JOBS = {
    "signal_routing": SignalRouting,
    "daily_topic_counts": DailyTopicCounts,
    "intent_bursts": IntentBursts,
    "latest_profiles": LatestProfiles,
    "response_health": ResponseHealth,
    "matchback": Matchback,
    "company_best_contact": CompanyBestContact,
}

Command = Callable[[argparse.Namespace, Tables, Rules], None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, clean up its scratch tables and return the exit code."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query)}")
        return 0
    try:
        rules = _rules(args)
        spark = spark or build_session()
        with scratch_scope(spark):
            args.run(args, open_tables(spark, args.data, args.store), rules)
    except (InputError, AnalysisException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() != "PATH_NOT_FOUND"
        ):
            raise
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _monthly(args: argparse.Namespace, tables: Tables, rules: Rules) -> None:
    """Pull the month's leads using the targeting and branch sheets, and export them as CSV."""
    sheet_paths = (args.targets, args.branches)
    settings = {
        "codes_heading": args.codes_heading,
        "store": args.store,
        **asdict(rules),
    }
    result = run_monthly_pull(
        tables.spark, args.data, *sheet_paths, args.output, **settings
    )
    export_location = result.leads_folder or "no export"
    print(
        f"{result.n_delivered} of {result.n_requested} requested leads: {export_location}"
    )
    if args.outbox:
        print(
            f"{upload_leads(result.leads, args.outbox).count()} people handed over: {args.outbox}"
        )


def _regions(args: argparse.Namespace, tables: Tables, rules: Rules) -> None:
    """Pull the selected regions into a lead table, skipping completed regions."""
    leads_df = ledger.run_regions(tables, args.output, args.regions, rules, args.run_no)
    print(f"{leads_df.count()} leads: {args.output}")


def _month(args: argparse.Namespace, tables: Tables, rules: Rules) -> None:
    """Add a month to a lead ledger, excluding previously delivered companies."""
    leads_df = ledger.run_month(LeadPull(tables, rules), args.output, args.month_no)
    print(f"{leads_df.count()} leads: {args.output}")


def _branch(args: argparse.Namespace, tables: Tables, rules: Rules) -> None:
    """Run the selected pull type for one branch and export its leads as CSV."""
    result = run_branch_pull(tables, args.branch_id, args.pull, rules)
    result.fulfilment.orderBy("target_id").select(
        "target_id", "requested", "delivered"
    ).show(1_000)
    print(
        f"{result.leads.count()} leads: {write_leads_csv(result.leads, args.output) or 'no export'}"
    )


def _accounts(args: argparse.Namespace, tables: Tables, rules: Rules) -> None:
    """Export a lead for each account list row as CSV, with a reason for rows that have none."""
    results_df = deliver_account_list(tables, args.output, rules)
    n_leads, n_rows = results_df.selectExpr("count(contact_id)", "count(*)").first()
    print(f"{n_leads} leads: {args.output if n_rows else 'no export'}")


def _refresh(args: argparse.Namespace, tables: Tables, rules: Rules) -> None:
    """Apply saved enrichments to the delivered leads, and export the changes as CSV."""
    print(f"{refresh_leads(tables, args.output, rules).count()} changes: {args.output}")


def _store(args: argparse.Namespace, tables: Tables, _: Rules) -> None:
    """Bucket profiles by person and partition customers and prospects by ZIP for later pulls."""
    store_path = build_store(
        tables, args.output, n_buckets=args.buckets, zip_digits=args.zip_digits
    )
    print(f"store: {store_path}")


def _update(args: argparse.Namespace, tables: Tables, _: Rules) -> None:
    """Upsert one input table into the store at the output path, and delete the given keys."""
    upserts_df = tables.optional(args.table)
    if upserts_df is None and not args.removed:
        raise InputError(
            f"there is no {tables.path(args.table)}, and nothing to remove"
        )
    deletes_df = tables.spark.read.parquet(args.removed) if args.removed else None
    update_store(tables.spark, args.output, args.table, upserts_df, deletes_df)
    print(f"{args.table} updated: {args.output}")


def _enrich(args: argparse.Namespace, tables: Tables, _: Rules) -> None:
    """Merge the latest saved enrichments into the profiles in the store at the output path."""
    stored_tables = StoredTables(tables.spark, args.output)
    changes_df = upkeep.apply_enrichments(stored_tables, tables.saved_responses)
    print(f"{changes_df.count()} profiles changed: {args.output}")


def _retire(args: argparse.Namespace, tables: Tables, rules: Rules) -> None:
    """Delete prospects that have become customers from the store at the output path."""
    stored_tables = StoredTables(tables.spark, args.output, args.data, verify=True)
    retired_df = upkeep.retire_converted_prospects(stored_tables, rules)
    print(f"{retired_df.count()} prospects retired: {args.output}")


def _history(args: argparse.Namespace, tables: Tables, _: Rules) -> None:
    """Load saved vendor responses into each person's profile history."""
    history_df = load_profile_history(tables.saved_responses, args.output)
    print(f"{history_df.count()} versions: {args.output}/history")


def _saved(args: argparse.Namespace, tables: Tables, rules: Rules) -> None:
    """Select leads from saved vendor responses and export them as CSV."""
    print(
        f"{run_saved_response_pull(tables, args.output, rules).count()} leads: {args.output}"
    )


def _validate(args: argparse.Namespace, tables: Tables, _: Rules) -> None:
    """Validate the inputs and quarantine invalid rows."""
    validate_inputs(tables, args.output).orderBy("subject").show(truncate=False)


def _stream(args: argparse.Namespace, tables: Tables, rules: Rules) -> None:
    """Run a streaming job on newly arrived files, resuming from its checkpoint."""
    job = STREAM_JOBS[args.job](tables, args.output, rules)
    stream_df = read_stream(
        tables.spark, job.source, args.arrivals, args.files_per_batch
    )
    job.start(stream_df, args.every).awaitTermination()
    print(f"{job.publish().count()} rows: {args.output}/result")


def _query(args: argparse.Namespace, tables: Tables, _: Rules) -> None:
    """Run a built-in query with the default rules and write the result as Parquet."""
    result_df = publish_table(QUERIES[args.name](tables.spark, args.data), args.output)
    print(f"{result_df.count()} rows: {args.output}")


def _rules(args: argparse.Namespace) -> Rules:
    rules = read_rules(args.rules) if args.rules else DEFAULT_RULES
    overrides = {"budget": args.budget, "matchback": args.matchback}
    return replace(
        rules, **{name: value for name, value in overrides.items() if value is not None}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="leadloom", description="Select sales leads with Spark."
    )
    parser.set_defaults(run=None, rules=None, store=None, budget=None, matchback=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, takes_rules: bool = True
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        command.add_argument(
            "--data", required=True, help="folder of the <table>.parquet inputs"
        )
        command.add_argument("--output", required=True, help="folder for the results")
        if takes_rules:
            command.add_argument(
                "--rules", help="JSON file that overrides default rules"
            )
            command.add_argument(
                "--store", help="output of the store command, to read from"
            )
            command.add_argument(
                "--budget", type=int, help="leads a month for the whole firm"
            )
            command.add_argument(
                "--matchback",
                action=argparse.BooleanOptionalAction,
                help="whether to remove people at customer and prospect addresses",
            )
        return command

    monthly = add_command("monthly", _monthly)
    monthly.add_argument("--targets", required=True, help="the targeting sheet, as CSV")
    monthly.add_argument("--branches", required=True, help="the branch list, as CSV")
    monthly.add_argument(
        "--codes-heading", default=CODES_HEADER, help="of the industry codes"
    )
    monthly.add_argument(
        "--outbox", help="also hand the leads to the marketing platform here"
    )

    regions = add_command("regions", _regions)
    regions.add_argument(
        "--regions", type=int, nargs="+", help="default: all that have targets"
    )
    regions.add_argument(
        "--run-no", type=int, default=1, help="stamped on the rows of this run"
    )

    branch = add_command("branch", _branch)
    branch.add_argument("branch_id", type=int)
    branch.add_argument("pull", choices=PULL_TYPES)

    add_command("month", _month).add_argument(
        "month_no", type=int, help="the month's number"
    )
    add_command("accounts", _accounts)
    add_command("refresh", _refresh)
    add_command("history", _history, takes_rules=False)
    add_command("saved", _saved)
    add_command("validate", _validate, takes_rules=False)

    store = add_command("store", _store, takes_rules=False)
    store.add_argument(
        "--buckets", type=int, help="files of profiles; default: by their number"
    )
    store.add_argument(
        "--zip-digits", type=int, choices=range(1, 6), help="that name a folder"
    )
    store.add_argument(
        "--store", help="take the tables from this store, with its changes"
    )

    update = add_command("update", _update, takes_rules=False)
    update.add_argument("table", choices=KEYS)
    update.add_argument("--removed", help="Parquet table of the keys whose rows go")
    add_command("enrich", _enrich, takes_rules=False)
    retire = add_command("retire", _retire, takes_rules=False)
    retire.add_argument("--rules", help="JSON file that overrides default rules")

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--arrivals", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="default: all that are waiting"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    add_command("query", _query, takes_rules=False).add_argument(
        "name", choices=QUERIES, metavar="name"
    )
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser
