from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from leadloom import InputError, Tables
from leadloom.session import run_in_parallel
from leadloom.session import ALLOW_DUPLICATE_KEYS_SETTING
from leadloom.sources import responses
from leadloom.sources.csv_files import read_leads_csv, write_leads_csv
from leadloom.sources.lasting import PartitionedTable, VersionedOutput, publish_table
from leadloom.sources.scratch import materialize, scratch_scope
from leadloom.sources.sheets import read_branches, read_targets
from tests import plain

TARGET_HEADER = (
    "Titles,Regnum,Notes,pulltype,Industry,vendorcodes,Percentages,Contacts per site"
)
BRANCH_HEADER = "budgetam,BRZIPCODE,REGNUM,BRCODE"


@pytest.fixture
def sheet(tmp_path):
    def write_csv(*lines: str, name: str = "sheet.csv", ending: str = "\n") -> str:
        (tmp_path / name).write_bytes("".join(line + ending for line in lines).encode())
        return str(tmp_path / name)

    return write_csv


@pytest.mark.parametrize(("start", "ending"), [("", "\n"), ("\ufeff", "\r\n")])
def test_read_targets_maps_columns_by_header_and_preserves_row_order(
    spark, sheet, start, ending
):
    lines = [
        ' "A" ,2.0,x,MHA,,,12.5,1',
        '"Chef, ""Sous""\nCook", 1 ,,,,,,',
        ",,,,,,,",
        ",,,,,,,",
    ]
    path = sheet(start + TARGET_HEADER, *lines, ending=ending)
    targets = read_targets(spark, path, codes_heading="vendorcodes")
    assert plain.rows(targets, "target_id", "region_id", "titles", "pct") == [
        (1, 2, ' "A" ', 12.5),
        (2, 1, 'Chef, "Sous"\nCook', None),
        (3, None, None, None),
        (4, None, None, None),
    ]


def test_read_targets_does_not_infer_industry_codes_from_similar_header(spark, sheet):
    with pytest.raises(InputError, match="lacks the columns .'industrycodes'"):
        read_targets(
            spark,
            sheet(TARGET_HEADER.replace("vendorcodes", "zipcodes"), ",,,,,02134,,"),
        )


def test_read_branches_preserves_raw_zip_codes(spark, sheet):
    branches = read_branches(spark, sheet(BRANCH_HEADER, "3,02134,1,7", ", 501.0,,8"))
    assert plain.rows(branches) == [
        (7, 1, "02134", 3, "02134"),
        (8, None, " 501.0", None, "00501"),
    ]


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        (["BRCODE,REGNUM,budgetam", "1,1,1"], "lacks the columns .'BRZIPCODE'"),
        (
            [BRANCH_HEADER, "1,1,1,7", "2,2,2,7"],
            "repeated or missing branch_id, such as .7",
        ),
        ([BRANCH_HEADER, "1,1,1,"], "repeated or missing branch_id"),
        (
            [BRANCH_HEADER, "many,1,1,7"],
            "budgetam must be of type int, but holds 'many'",
        ),
        ([], "lacks the columns"),
    ],
)
def test_read_branches_rejects_invalid_sheet(spark, sheet, lines, complaint):
    with pytest.raises(InputError, match=complaint):
        read_branches(spark, sheet(*lines))


def test_read_targets_rejects_multiple_files(spark, sheet, tmp_path):
    for name in ("a.csv", "b.csv"):
        sheet(TARGET_HEADER, ",1,,,,,,", name=name)
    with pytest.raises(InputError, match="several files"):
        read_targets(spark, str(tmp_path))


def test_unknown_or_missing_table_raises_input_error(spark):
    with pytest.raises(InputError, match="unknown tables"):
        Tables(spark, contact=spark.range(1))
    with pytest.raises(InputError, match="contacts was not given"):
        Tables(spark)["contacts"]


def test_schema_validation_rejects_missing_column(spark, town, tmp_path):
    town.prospects.drop("street").write.parquet(f"{tmp_path}/prospects.parquet")
    with pytest.raises(InputError, match="prospects lacks the columns .'street'"):
        Tables(spark, str(tmp_path), verify=True)["prospects"]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        'a,"b"',
        " 007 ",
        "\tx\ny\r\nz\r",
        "\\",
        '\\"',
        '""',
        "#",
        "null",
        "東é ",
        None,
    ]
    timestamp = datetime(2022, 11, 1, 1, 2, 3, 456789, tzinfo=UTC)
    df = plain.create_df(
        spark,
        [
            (text, [text, ""], (text, 1), {"k": text}, timestamp, date(2022, 1, 2))
            for text in texts
        ],
        "text string, list array<string>, pair struct<t string, n int>, map map<string, string>,"
        " moment timestamp, day date",
    )
    write_leads_csv(df, str(tmp_path))
    reloaded_df = read_leads_csv(spark, str(tmp_path), df.schema)
    assert plain.bag(reloaded_df.toArrow()) == plain.bag(df.toArrow())


def test_export_replaces_previous_version(spark, tmp_path):
    path = f"{tmp_path}/export [1]"
    df = spark.range(5)
    assert write_leads_csv(df.limit(0), path) is None
    assert not Path(path).exists()
    for version, count in enumerate((5, 2, 0), 1):
        write_leads_csv(df.limit(count), path)
        assert read_leads_csv(spark, path, df.schema).count() == count
        assert Path(path, "_CURRENT").read_text() == f"version-0000{version}"


def test_failed_write_preserves_current_version(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    publish_table(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="disk full"):
        publish_table(
            spark.range(3).selectExpr("int(raise_error('disk full')) id"), str(tmp_path)
        )
    assert spark.read.parquet(output.current()).count() == 3
    assert (tmp_path / "_CURRENT").read_text() == "version-00001"
    publish_table(spark.range(1), str(tmp_path))
    assert spark.read.parquet(output.current()).count() == 1


def test_partition_writes_are_idempotent(spark, tmp_path):
    partitioned_table = PartitionedTable(spark, str(tmp_path), "id bigint")
    assert partitioned_table.read().isEmpty()
    for partition_id in (-1, 0, 1, 5):
        partitioned_table.add(
            spark.range(-1, 2).where(f"id = {partition_id}"), partition_id
        )
    partitioned_table.add(spark.range(1, 2), 1)
    assert partitioned_table.finished() == {-1, 0, 1, 5}
    assert plain.rows(partitioned_table.read()) == [(-1,), (0,), (1,)]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def input_files_exist(df):
        return all(
            Path(file.removeprefix("file://")).exists() for file in df.inputFiles()
        )

    unscoped_df = materialize(spark.range(2))
    with scratch_scope(spark):
        (scoped_df,) = run_in_parallel(spark, lambda: materialize(spark.range(2)))
        assert input_files_exist(scoped_df)
    assert input_files_exist(unscoped_df)
    assert not input_files_exist(scoped_df)
    assert spark.conf.get("spark.checkpoint.dir") in unscoped_df.inputFiles()[0]


def test_classify_responses_assigns_outcome_and_record_count(table):
    # These response bodies are synthetic, and some are intentionally malformed.
    cases = [
        ("contact_search", 200, ' {"x": 1, "d\\u0061ta": [{}, null]}\n', "ok", 2),
        ("contact_search", 200, '{"data":[]}', "ok", 0),
        ("contact_search", 200, '{"data":[{"id":1}],"x":1,"x":2}', "ok", 1),
        ("contact_search", 200, '{"data":[{"id":1}]', "rejected", 0),
        ("contact_search", 200, '{"data":[{"id":1}]}]', "rejected", 0),
        ("contact_search", 200, '{"data":[]} trailing', "rejected", 0),
        ("contact_search", 200, '{"data":{"result":[]}}', "rejected", 0),
        ("contact_search", 500, '{"data":[{"id":1}]}', "rejected", 0),
        (
            "contact_search",
            400,
            '{"success":false,"statusCode":400}',
            "past_last_page",
            0,
        ),
        ("contact_search", 401, '{"success":false,"statusCode":400}', "rejected", 0),
        ("enrich", 200, '{"data":{"result":[]}}', "ok", 0),
        (
            "enrich",
            200,
            '{"data":{"result":[{"data":[{}]},{"data":[{},{}]}]}}',
            "ok",
            1,
        ),
        ("enrich", 200, '{"data":{"result":[{}]}}', "rejected", 0),
        ("enrich", None, None, "rejected", 0),
    ]
    columns = ("response_id", "endpoint", "status_code", "body")
    responses_df = table(
        "saved_responses", *(dict(zip(columns, (n, *c))) for n, c in enumerate(cases))
    )
    classified = plain.rows(
        responses.classify_responses(responses_df), *columns, "outcome", "n_records"
    )
    assert [row[1:] for row in classified] == cases


@pytest.mark.parametrize("allowed", ["true", "false"])
def test_json_parsing_enforces_types_and_keeps_last_duplicate_key(
    spark, table, session_settings, allowed
):
    session_settings({ALLOW_DUPLICATE_KEYS_SETTING: allowed})
    body = '{"data":[{"id":"7","hasEmail":"yes"},{"id":1,"id":2,"hasEmail":true,"x":0,"x":0}]}'
    responses_df = table(
        "saved_responses", dict(endpoint="contact_search", status_code=200, body=body)
    )
    contacts = responses.flatten_contact_responses(responses_df)
    assert plain.rows(contacts, "contact_id", "has_email") == [(2, True), (None, None)]
    assert spark.conf.get(ALLOW_DUPLICATE_KEYS_SETTING) == allowed


def test_type_mismatch_nulls_only_the_affected_field(table):
    body = '{"data":[{"id":1.5,"jobTitle":"A\\u2013B","company":"x"},{"id":2,"company":{"id":3}}]}'
    responses_df = table(
        "saved_responses", dict(endpoint="contact_search", status_code=200, body=body)
    )
    contacts = responses.flatten_contact_responses(responses_df)
    assert plain.rows(
        contacts, "position", "contact_id", "company_id", "job_title"
    ) == [
        (1, None, None, "A–B"),
        (2, 2, 3, None),
    ]
