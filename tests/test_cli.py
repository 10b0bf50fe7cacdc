import json

import pytest

from leadloom.catalog import QUERIES
from leadloom.cli import main
from tests.odd_tables import write_table
from tests.town import BUDGET, TOWN_TABLES

TARGETS_CSV = """Regnum,pulltype,Industry,industrycodes,Titles,Percentages,Contacts per site
1,MHA,"Food,plants",food,"Plant Manager, Site Lead",100,1
"""
BRANCHES_CSV = "BRCODE,REGNUM,BRZIPCODE,budgetam\n1,1,2134,4\n"


@pytest.fixture
def run(spark, town_dir, tmp_path, capsys):
    def run_cli(*args):
        dir_args = ["--data", town_dir, "--output", f"{tmp_path}/out"]
        exit_code = main([*map(str, args), *dir_args], spark)
        captured = capsys.readouterr()
        return exit_code, captured.out + captured.err

    return run_cli


@pytest.fixture
def file(tmp_path):
    def write_file(name, text):
        (tmp_path / name).write_text(text)
        return tmp_path / name

    return write_file


def test_monthly_command_exports_and_uploads(run, file, tmp_path):
    sheet_args = [
        "--targets",
        file("t.csv", TARGETS_CSV),
        "--branches",
        file("b.csv", BRANCHES_CSV),
    ]
    rules_path = file("rules.json", json.dumps({"budget": 1, "min_revenue": 1}))
    exit_code, output = run(
        "monthly",
        *sheet_args,
        "--rules",
        rules_path,
        "--budget",
        9,
        "--outbox",
        tmp_path / "outbox",
    )
    assert exit_code == 0
    assert "4 of 9 requested leads" in output
    assert "4 people handed over" in output
    assert list(tmp_path.glob("out/leads/version-00001/*.csv"))


def test_invalid_sheet_is_reported_without_traceback(run, file):
    duplicates_path = file("b.csv", BRANCHES_CSV + "1,1,2134,4\n")
    exit_code, output = run(
        "monthly",
        "--targets",
        file("t.csv", TARGETS_CSV),
        "--branches",
        duplicates_path,
    )
    assert exit_code == 1
    assert (
        output
        == f"error: {duplicates_path} has a repeated or missing branch_id, such as [1]\n"
    )


def test_missing_file_is_reported_without_traceback(run, file, tmp_path):
    sheet_args = [
        "--targets",
        tmp_path / "absent.csv",
        "--branches",
        file("b.csv", BRANCHES_CSV),
    ]
    exit_code, output = run("monthly", *sheet_args)
    assert exit_code == 1
    assert "absent.csv" in output


@pytest.mark.parametrize(
    ("arguments", "outcome"),
    [
        (["regions", "--regions", 2, "--budget", BUDGET, "--no-matchback"], "1 leads"),
        (["month", 202211, "--budget", BUDGET], "3 leads"),
        (["accounts"], "0 leads: no export"),
        (["branch", "1", "intent"], "1 leads"),
        (["history"], "0 versions"),
        (["saved"], "0 leads"),
        (["validate"], "contacts.contact_id"),
        (["query", "plan_requests"], "3 rows"),
    ],
    ids=lambda value: str(value[0]) if isinstance(value, list) else "",
)
def test_command_prints_expected_output(run, arguments, outcome):
    exit_code, output = run(*arguments)
    assert exit_code == 0
    assert outcome in output


def test_stream_command_processes_new_files(run, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("arrivals")
    for n, expected in enumerate(["1 rows", "2 rows"]):
        write_table(
            source_dir / f"{n}.parquet",
            "intent_signals",
            TOWN_TABLES["intent_signals"][: n + 1],
        )
        assert run("stream", "intent_bursts", "--arrivals", source_dir)[1].startswith(
            expected
        )


def test_list_command_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(": ")[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)
