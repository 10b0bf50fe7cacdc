"""Tests for the jobs that write persistent output, including failure recovery and idempotency."""

import csv
import json
from pathlib import Path

import pytest

from leadloom import InputError, Rules, Tables
from leadloom.plans import ledger, saved
from leadloom.plans.monthly import run_monthly_pull
from leadloom.plans.pull import LeadPull
from leadloom.plans.upload import UPLOAD_FIELDS, upload_leads
from leadloom.plans.validation import validate_inputs
from leadloom.queries.pulls import marketing_platform_upload
from leadloom.queries.pulls_sql import MONTHLY_LEAD_PULL
from leadloom.sources.lasting import PartitionedTable, VersionedOutput
from leadloom.sources.schemas import PROFILE_FIELDS
from leadloom.sources.sheets import write_branches, write_targets
from tests import plain
from tests.odd_tables import write_tables
from tests.town import BUDGET, INTENT_LEADS, TERRITORY_LEADS, TOWN_TABLES

RULES = Rules(budget=BUDGET)


@pytest.fixture(scope="module")
def sheets(spark, town_dir, tmp_path_factory):
    sheets_dir = tmp_path_factory.mktemp("sheets")
    tables = Tables(spark, town_dir)
    write_targets(tables.targets, f"{sheets_dir}/targets", keep_ids=False)
    write_branches(tables.branches, f"{sheets_dir}/branches")
    return f"{sheets_dir}/targets", f"{sheets_dir}/branches"


def read_csv_records(directory):
    contents = (file.read_text() for file in Path(directory).rglob("*.csv"))
    return [record for text in contents for record in csv.DictReader(text.splitlines())]


def test_monthly_run_exports_leads_and_fulfilment_report(
    spark, town_dir, sheets, tmp_path
):
    run = run_monthly_pull(spark, town_dir, *sheets, str(tmp_path), budget=BUDGET)
    exported = read_csv_records(run.leads_folder)
    assert (
        sorted(int(lead["contact_id"]) for lead in exported)
        == TERRITORY_LEADS + INTENT_LEADS
    )
    assert exported[0].keys() >= PROFILE_FIELDS.keys()
    report = read_csv_records(tmp_path / "fulfilment")
    counts = sorted(
        (row["branch_id"], row["requested"], row["delivered"]) for row in report
    )
    assert counts == [("1", "2", "2"), ("2", "2", "1"), ("3", "2", "0")]


def test_monthly_run_skips_lead_export_when_empty(spark, town_dir, sheets, tmp_path):
    run = run_monthly_pull(spark, town_dir, *sheets, str(tmp_path), budget=0)
    assert run.leads.isEmpty()
    assert run.leads_folder is None
    assert not (tmp_path / "leads").exists()


def test_customer_and_prospect_tables_are_optional_without_matchback(
    spark, sheets, tmp_path
):
    write_tables(tmp_path, TOWN_TABLES, leave_out=["customer_sites", "prospects"])
    output_dir = f"{tmp_path}/out"
    run = run_monthly_pull(
        spark, str(tmp_path), *sheets, output_dir, BUDGET, matchback=False
    )
    assert plain.column(run.leads, "contact_id") == [12, 21, 41]


def test_region_run_resumes_after_interruption(town, tmp_path):
    path = str(tmp_path)
    ledger.run_regions(town, path, [2, 3], RULES, run_no=1)
    # Simulate the uncommitted output of a run that crashed while writing region 1.
    orphaned_partition = tmp_path / "attempt-dead" / "part=1"
    orphaned_partition.mkdir(parents=True)
    (orphaned_partition / "part-0.parquet").write_bytes(b"PAR1")

    leads = ledger.run_regions(town, path, None, RULES, run_no=2)
    assert plain.rows(leads, "contact_id", "run_no") == [(12, 2), (22, 2), (41, 1)]

    paths_before = set(tmp_path.rglob("*"))
    assert plain.rows(
        ledger.run_regions(town, path, None, RULES, run_no=3)
    ) == plain.rows(leads)
    assert set(tmp_path.rglob("*")) == paths_before


def test_regions_committed_before_failure_are_not_rewritten(
    town, tmp_path, monkeypatch
):
    attempted_regions = []
    original_add = PartitionedTable.add

    def fail_once_in_region_2(table, rows, region_id):
        attempted_regions.append(region_id)
        if attempted_regions == [1, 2]:
            rows = rows.selectExpr("*", "string(raise_error('power cut')) AS failure")
        original_add(table, rows, region_id)

    monkeypatch.setattr(PartitionedTable, "add", fail_once_in_region_2)
    with pytest.raises(Exception, match="power cut"):
        ledger.run_regions(town, str(tmp_path), None, RULES, run_no=1)
    leads = ledger.run_regions(town, str(tmp_path), None, RULES, run_no=2)
    assert plain.rows(leads, "contact_id", "run_no") == [(12, 1), (22, 1), (41, 2)]
    assert attempted_regions == [1, 2, 2, 3]


def test_run_month_excludes_delivered_companies_and_is_idempotent(town, tmp_path):
    pull = LeadPull(town, RULES)
    for month_no in (1, 1, 2, 3, 2):
        leads = ledger.run_month(pull, str(tmp_path), month_no)
    assert plain.rows(leads, "month_no", "contact_id") == [
        (1, 12),
        (1, 22),
        (1, 41),
        (2, 32),
    ]


def test_validation_quarantines_invalid_rows(spark, odd_dir, tmp_path):
    counts = validate_inputs(Tables(spark, odd_dir), str(tmp_path)).where("n_bad > 0")
    quarantine = spark.read.parquet(VersionedOutput(spark, str(tmp_path)).current())
    quarantine_counts = quarantine.groupBy("subject", "rule").count()
    assert plain.rows(quarantine_counts) == plain.rows(
        counts, "subject", "rule", "n_bad"
    )
    records = plain.column(quarantine.where("subject = 'branches.am_count'"), "record")
    assert {json.loads(record).get("am_count") for record in records} <= {None, -2}


def test_validation_raises_on_schema_mismatch(spark, town, town_dir, tmp_path):
    for contacts, error_pattern in (
        (town.contacts.drop("zip"), r"lacks the columns \['zip'\]"),
        (
            town.contacts.withColumn("zip", town.contacts.accuracy_score),
            "zip is int, not string",
        ),
    ):
        with pytest.raises(InputError, match=error_pattern):
            validate_inputs(Tables(spark, town_dir, contacts=contacts), str(tmp_path))


def test_saved_response_pull_quarantines_rejected_responses(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    assert not saved.run_saved_response_pull(tables, str(tmp_path)).isEmpty()
    assert list((tmp_path / "leads").rglob("*.csv"))
    rejected = spark.read.parquet(
        VersionedOutput(spark, f"{tmp_path}/rejected").current()
    )
    assert rejected.exceptAll(tables.saved_responses).isEmpty()
    assert {None, "", "<html>Bad gateway</html>"} <= set(plain.column(rejected, "body"))


def test_profile_upsert_is_idempotent(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    upserted = saved.upsert_profiles(
        tables.profiles, tables.saved_responses, str(tmp_path)
    )
    first_version = spark.read.parquet(VersionedOutput(spark, str(tmp_path)).current())
    saved.upsert_profiles(first_version, tables.saved_responses, str(tmp_path))
    second_version = spark.read.parquet(VersionedOutput(spark, str(tmp_path)).current())
    assert plain.bag(second_version.toArrow()) == plain.bag(first_version.toArrow())
    unchanged_cols = ["contact_id", "company_text", "within_eu"]
    existing = upserted.where("action != 'inserted'")
    assert plain.rows(existing, *unchanged_cols) == plain.rows(
        tables.profiles, *unchanged_cols
    )


@pytest.fixture
def leads(spark):
    """Seven contacts, each selected by branches 1 and 2, with branch 2 having the earlier pick."""
    picks = plain.create_df(
        spark,
        [(n, n, branch, 1, 3 - branch) for n in range(7) for branch in (1, 2)],
        "contact_id bigint, company_id bigint, branch_id bigint, target_id bigint, pick int",
    )
    null_cols = (
        f"CAST(NULL AS {PROFILE_FIELDS[name]}) AS {name}" for name in UPLOAD_FIELDS
    )
    return picks.selectExpr("*", "1L AS region_id", *null_cols)


def test_upload_sends_each_contact_once_in_bounded_batches(leads, tmp_path):
    def send(key, payload):
        (tmp_path / f"{key}.json").write_text(payload)

    outbox = f"{tmp_path}/outbox"
    upload_leads(leads.where("contact_id < 5"), outbox, send, batch_size=2)
    for _ in range(2):
        uploaded = upload_leads(leads, outbox, send, batch_size=2)

    expected = [(n, 2, 1 if n < 5 else 2) for n in range(7)]
    assert plain.rows(uploaded, "contact_id", "branch_id", "upload_no") == expected
    batches = [json.loads(file.read_text()) for file in tmp_path.glob("*.json")]
    sent_ids = sorted([record["contact_id"] for record in batch] for batch in batches)
    assert sent_ids == [[0, 1], [2, 3], [4], [5, 6]]


def test_failed_upload_is_not_recorded(leads, tmp_path):
    def failing_send(key, payload):
        raise ConnectionError("the platform is down")

    with pytest.raises(Exception, match="the platform is down"):
        upload_leads(leads, str(tmp_path), failing_send)
    assert plain.column(upload_leads(leads, str(tmp_path)), "upload_no") == [1] * 7


def test_monthly_upload_contains_each_lead_once(spark, data_dir):
    monthly_leads = plain.run_sql(data_dir, MONTHLY_LEAD_PULL)
    uploaded = marketing_platform_upload(spark, data_dir)
    assert plain.column(uploaded, "contact_id") == sorted(
        set(monthly_leads["contact_id"].to_pylist())
    )
