import pytest

from leadloom.functions import text
from leadloom.operators import columns
from leadloom.operators.rows import distinct_keys, union_batches
from tests import plain

CASES = {
    text.clean_zip: {
        "2134": "02134",
        " 2134.0 ": "02134",
        "2134.0.0": "2134.0",
        "30301-1234": "30301-1234",
        "N/A": "00N/A",
        ".0": None,
        "  ": None,
        None: None,
    },
    text.comma_items: {
        " a b ,,c, a b": ["a b", "c"],
        "\ta": ["\ta"],
        " , ": [],
        None: [],
    },
    text.first_word: {" 12A Main": "12A", "\t100, Main": "100,", " \n": "", None: ""},
    text.words: {"Plânt b_2, B_2 a": ["a", "b_2", "plnt"], "---": [], None: []},
    text.match_key: {" Ann  LEE ": "ann  lee", " ": None},
    text.digits: {"+1 (555) 010-0001": "15550100001", "n/a": "", " ": None},
    text.industry_keyword: {"Sector, Food ,x": "Food", "food": None, "Sector, ": None},
    text.printed_id: {
        "{'id': 7, 'name': 'A'}": 7,
        "{'id':7}": 7,
        "{'id': None, 'parent': {'id': 8}}": 8,
        "{'id': 99999999999999999999}": None,
        "nan": None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    input_df = plain.create_df(
        spark, [(value,) for value in CASES[function]], "value string"
    )
    assert (
        dict(input_df.select("value", function("value")).collect()) == CASES[function]
    )


def test_flag_address_matches(spark):
    cases = [
        ("100 Main Street", "100 Main St", True),
        ("100 Main St", "100 Oak St", True),
        ("PO Box 12", "PO Box 99", True),
        ("100\tMain St", " 100 Main St", True),
        ("100 Main St", "101 Main St", False),
        ("12A Main St", "12a Main St", False),
        ("100, Main St", "100 Main St", False),
        ("100 Main Street", "100 Industrial Parkway", False),
        (" ", " ", False),
        (None, "100 Main St", False),
    ]
    pairs_df = plain.create_df(spark, cases, "a string, b string, expected boolean")
    flagged_df = columns.flag_address_matches(pairs_df, "a", "b")
    assert flagged_df.where("NOT is_match <=> expected").collect() == []


def test_transforms_accept_arbitrary_column_names_and_numeric_zips(spark):
    input_df = plain.create_df(
        spark,
        [(2134, 2134.0, (7, "A"), "{'id': 8}", "Retail,stores")],
        "`Post Code` int, bill double, company struct<id int, name string>,"
        " `as text` string, Industry string",
    )
    result_df = (
        input_df.transform(columns.normalize_zips, ["Post Code", "bill"])
        .transform(columns.with_company_id)
        .transform(columns.company_id_from_text, "as text")
        .transform(columns.with_industry_keyword)
    )
    actual = plain.rows(
        result_df, "Post Code", "bill", "company_id", "parsed_id", "keyword"
    )
    assert actual == [("02134", "02134", 7, 8, "stores")]


def test_union_preserves_duplicates_and_fills_missing_columns(spark):
    first_df = plain.create_df(spark, [(1, "a"), (1, "a")], "id int, name string")
    second_df = plain.create_df(spark, [(2,)], "id int")
    combined_df = union_batches(first_df, second_df.limit(0), second_df)
    assert plain.rows(combined_df) == [(1, "a"), (1, "a"), (2, None)]
    assert plain.rows(distinct_keys(combined_df, ["id"])) == [(1,), (2,)]
