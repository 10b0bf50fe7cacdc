"""A store returns the same rows as the source files and supports bucket and partition pruning."""

import re
from pathlib import Path

import pytest

from leadloom import InputError, StoredTables, Tables, build_store
from leadloom.cli import main
from leadloom.operators.profiles import enrich_contacts, with_profile_details
from leadloom.plans import branch, screening
from leadloom.sources import store
from tests import plain
from tests.town import BUDGET


@pytest.fixture(scope="module")
def stored(spark, sample_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("store") / "it's a store")
    build_store(Tables(spark, sample_dir), path, n_buckets=128, zip_digits=2)
    return StoredTables(spark, path, sample_dir)


def count_files_read(df):
    return [metrics.get("numFiles", 0) for _, metrics in plain.collect_plan_metrics(df)]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_edge_case_tables_round_trip_and_leave_catalog_empty(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir, verify=True)
    build_store(tables, str(tmp_path), n_buckets=3)
    reloaded = StoredTables(spark.newSession(), str(tmp_path))
    for name in (*store.BY_PERSON, *store.BY_AREA):
        assert plain.bag(reloaded[name].toArrow()) == plain.bag(tables[name].toArrow())
    assert spark.catalog.listTables() == []


def test_bucketed_joins_do_not_shuffle_profiles_or_details(stored, session_settings):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    contacts = stored.contacts.select("contact_id")
    profiles, details = (stored.of_people(name, contacts) for name in store.BY_PERSON)
    plan = get_executed_plan(
        with_profile_details(enrich_contacts(contacts, profiles), contacts, details)
    )
    assert plan.count("Bucketed: true") == 2
    shuffled = re.findall(r"(?s)Exchange.*?FileScan parquet \S*\[(.*?)\]", plan)
    assert shuffled and all(
        re.fullmatch(r"contact_id#\d+L", columns) for columns in shuffled
    )


def test_branch_pull_prunes_buckets_and_returns_same_leads(spark, sample_dir, stored):
    tables = Tables(spark, sample_dir)
    branch_id = branch.find_largest_branch(tables)
    leads = branch.BranchPull(stored, branch_id, "territory").leads()
    expected = plain.rows(branch.BranchPull(tables, branch_id, "territory").leads())
    assert expected and plain.rows(leads) == expected
    (scan_metrics,) = (
        metrics
        for name, metrics in plain.collect_plan_metrics(leads)
        if "leadloom_" in name
    )
    buckets_read = 128 * scan_metrics["numOutputRows"] / tables.profiles.count()
    assert buckets_read < 1.1 * len(expected) < 128 / 3


def test_lookup_prunes_buckets_when_ids_exceed_in_list_limit(stored, monkeypatch):
    monkeypatch.setattr(store, "MAX_LISTED_IDS", 3)
    ids = plain.rows(stored.profiles, "contact_id")[::400]
    contacts = plain.create_df(stored.spark, ids, "contact_id bigint")
    actual = stored.of_people("profiles", contacts)
    assert actual.columns == stored.profiles.columns
    assert set(ids) <= set(plain.rows(actual, "contact_id"))
    assert 3 < max(count_files_read(actual.select("contact_id"))) <= len(ids) < 128 / 4


@pytest.mark.parametrize(
    "extract", [screening.customers_near, screening.prospects_near]
)
def test_extract_prunes_partitions_by_contact_area(
    spark, sample_dir, stored, session_settings, extract
):
    session_settings({"spark.sql.maxMetadataStringLength": "1000"})
    tables = Tables(spark, sample_dir)
    sites = tables.customer_sites.where("left(service_zip, 2) != left(billing_zip, 2)")
    site = sites.first()
    prospect = tables.prospects.first()
    zips = [site.service_zip, site.billing_zip, prospect.zip, "N/A", None]
    contacts = plain.create_df(spark, [(zip_code,) for zip_code in zips], "zip string")
    actual = extract(stored, contacts)
    expected = plain.rows(extract(tables, contacts))
    assert expected and plain.rows(actual) == expected
    assert re.search(r"PartitionFilters: \[area#\d+ (IN|=)", get_executed_plan(actual))
    assert max(count_files_read(actual)) <= 4 < len(stored.prospects.inputFiles()) / 10


def test_rebuild_replaces_version_and_overrides_take_precedence(
    spark, town, town_dir, tmp_path
):
    path = str(tmp_path)
    with pytest.raises(InputError):
        StoredTables(spark, path)
    with pytest.raises(InputError):
        build_store(town, path, ["contacts"])
    with pytest.raises(InputError):
        build_store(town, f"{path}/[1]")
    build_store(town, path, n_buckets=2)
    build_store(Tables(spark, profiles=town.profiles.limit(3)), path, n_buckets=2)
    assert StoredTables(spark, path, town_dir).profiles.count() == 3
    overridden = StoredTables(spark, path, profiles=town.profiles)
    assert (
        overridden.of_people("profiles", town.contacts).count() == town.profiles.count()
    )


def test_cli_pulls_from_store_without_its_source_files(
    spark, town_dir, tmp_path, capsys
):
    path = str(tmp_path / "store")
    data_dir = tmp_path / "rest"
    assert (
        main(["store", "--data", town_dir, "--output", path, "--buckets", "4"], spark)
        == 0
    )
    data_dir.mkdir()
    for name in ("branches", "targets", "zip_centroids", "companies", "contacts"):
        (data_dir / f"{name}.parquet").symlink_to(Path(town_dir) / f"{name}.parquet")
    pull_args = [
        "branch",
        "1",
        "territory",
        "--budget",
        str(BUDGET),
        "--output",
        str(tmp_path / "out"),
    ]
    assert main([*pull_args, "--data", str(data_dir), "--store", path], spark) == 0
    assert "2 leads" in capsys.readouterr().out
