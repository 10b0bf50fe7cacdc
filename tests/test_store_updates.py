"""Incremental store updates are merged on read and keep joins and lookups efficient."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from leadloom import InputError, StoredTables, Tables, build_store, update_store
from leadloom.cli import main
from leadloom.operators.profiles import enrich_contacts
from leadloom.plans import screening, upkeep
from leadloom.sources import files
from tests import plain
from tests.odd_tables import write_table
from tests.test_store import count_files_read, get_executed_plan
from tests.town import BUDGET, FAR, HERE


@pytest.fixture
def path(town, tmp_path):
    build_store(town, str(tmp_path / "store"), n_buckets=4, zip_digits=2)
    return str(tmp_path / "store")


def test_changes_are_merged_on_read_until_rebuild_compacts_them(
    spark, town, table, path
):
    def get_base_file_mtimes():
        return {
            file: file.stat().st_mtime_ns for file in Path(path).glob("*/profiles/*")
        }

    def read_streets():
        return plain.rows(StoredTables(spark, path).profiles, "contact_id", "street")

    initial_mtimes, expected = get_base_file_mtimes(), dict(read_streets())
    for upserts, deletes in [
        ({11: "a", 99: "b"}, [12]),
        ({12: "c", 13: None}, [13, 99, 5]),
        ({}, []),
    ]:
        upserts_df = table(
            "profiles",
            *(dict(contact_id=n, street=street) for n, street in upserts.items())
        )
        deletes_df = plain.create_df(spark, [(n,) for n in deletes], "contact_id int")
        update_store(spark, path, "profiles", upserts_df, deletes_df)
        expected = {
            n: street for n, street in expected.items() if n not in deletes
        } | upserts
        assert read_streets() == sorted(expected.items())
    assert get_base_file_mtimes() == initial_mtimes

    rebuilt_path = build_store(StoredTables(spark, path), path, n_buckets=2)
    assert read_streets() == sorted(expected.items())
    assert not (Path(rebuilt_path) / "changes").exists()


def test_relocated_customer_appears_once_and_only_in_new_partitions(spark, table, path):
    def get_customer_ids_near(*zips):
        contacts = plain.create_df(
            spark, [(zip_code,) for zip_code in zips], "zip string"
        )
        customers = screening.customers_near(StoredTables(spark, path), contacts)
        return plain.column(customers, "customer_id")

    relocated_site = dict(
        customer_id=1, service_zip=FAR, service_address="1 Elm", billing_zip="60601"
    )
    for site in (relocated_site, dict(customer_id=2, service_zip="60601")):
        update_store(spark, path, "customer_sites", table("customer_sites", site))
    assert (
        get_customer_ids_near(HERE),
        get_customer_ids_near(FAR),
        get_customer_ids_near("60601"),
        get_customer_ids_near(FAR, "60601"),
    ) == ([], [1], [1, 2], [1, 2])


def test_updated_profiles_avoid_shuffles_and_full_scans(
    spark, sample_dir, tmp_path, session_settings
):
    tables = Tables(spark, sample_dir, verify=True)
    path = str(tmp_path)
    build_store(tables, path, ["profiles"], n_buckets=16)
    updates_df = tables.profiles.where("contact_id % 10 = 0").withColumn(
        "street", lit("1 New Road")
    )
    update_store(spark, path, "profiles", updates_df)
    stored = StoredTables(spark, path)

    lookup_df = stored.of_people("profiles", updates_df.limit(1)).select("street")
    assert plain.rows(lookup_df) == [("1 New Road",)]
    assert max(count_files_read(lookup_df)) == 1

    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    contacts = tables.contacts.select("contact_id")
    joined = enrich_contacts(contacts, stored.profiles, ["street"])
    shuffled = re.findall(
        r"(?s)Exchange.*?FileScan parquet \S*\[(.*?)\]", get_executed_plan(joined)
    )
    assert shuffled and all(
        re.fullmatch(r"contact_id#\d+L", columns) for columns in shuffled
    )
    profiles = updates_df.union(tables.profiles.where("contact_id % 10 != 0"))
    assert plain.rows(joined) == plain.rows(
        enrich_contacts(contacts, profiles, ["street"])
    )


def test_invalid_and_uncommitted_updates_leave_store_unchanged(
    spark, town, table, path, monkeypatch
):
    updates_df = table("profiles", dict(contact_id=11))
    for name, invalid_df in [
        ("contacts", town.contacts),
        ("profiles", updates_df.union(updates_df)),
        ("profiles", updates_df.drop("street")),
        ("prospects", table("prospects", dict(zip=HERE))),
    ]:
        with pytest.raises(InputError):
            update_store(spark, path, name, invalid_df)

    def fail_marker_write(*_):
        raise OSError("stopped before the marker")

    monkeypatch.setattr(files, "touch", fail_marker_write)
    with pytest.raises(OSError):
        update_store(spark, path, "profiles", updates_df)
    actual = StoredTables(spark, path).profiles
    assert plain.bag(actual.toArrow()) == plain.bag(town.verified("profiles").toArrow())


def test_apply_enrichments_is_idempotent(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    path = str(tmp_path)
    build_store(tables, path, ["profiles"], n_buckets=3)
    first_count, second_count = (
        upkeep.apply_enrichments(
            StoredTables(spark, path), tables.saved_responses
        ).count()
        for _ in range(2)
    )
    assert first_count > second_count == 0
    assert len(list(tmp_path.glob("*/changes/profiles/version-*"))) == 1


def test_cli_store_updates_are_visible_to_next_pull(
    spark, town_dir, path, tmp_path, capsys
):
    def run_cli(*args, data=town_dir, output=path):
        exit_code = main(
            [*map(str, args), "--data", str(data), "--output", str(output)], spark
        )
        return capsys.readouterr().out if exit_code == 0 else None

    def count_leads():
        pull_args = ("branch", 1, "territory", "--budget", 10 * BUDGET, "--store", path)
        return int(
            re.search(r"(\d+) leads", run_cli(*pull_args, output=tmp_path / "out"))[1]
        )

    initial_count = count_leads()
    new_customers = [
        dict(customer_id=2, service_zip=HERE, service_address="7 Dock Lane")
    ]
    write_table(tmp_path / "customer_sites.parquet", "customer_sites", new_customers)
    write_table(tmp_path / "erased.parquet", "profiles", [dict(contact_id=32)])
    assert run_cli("update", "prospects", data=tmp_path) is None
    assert run_cli("update", "customer_sites", data=tmp_path)
    assert run_cli(
        "update", "profiles", "--removed", tmp_path / "erased.parquet", data=tmp_path
    )
    assert run_cli("retire").startswith("1 prospects retired")
    assert run_cli("enrich").startswith("0 profiles changed")
    assert count_leads() == initial_count - 1
    assert "version-00002" in run_cli("store", "--store", path, "--buckets", 2)
    assert StoredTables(spark, path).prospects.isEmpty()
