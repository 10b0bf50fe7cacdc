"""Approximate queries stay within tolerance of the exact results."""

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

from leadloom.functions.similarity import score_batch
from leadloom.operators.companies import suggest_companies
from leadloom.queries import (
    markets,
    markets_sql,
    searches,
    searches_sql,
    tuning,
    tuning_sql,
)
from tests import plain


def test_market_reach_is_within_five_percent(spark, data_dir):
    exact = sorted(plain.bag(plain.run_sql(data_dir, markets_sql.EXACT_MARKET_REACH)))
    estimated = plain.rows(markets.approx_market_reach(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimates, counts in zip(estimated, exact, strict=True):
        for estimate, count in zip(estimates[2:], counts[2:], strict=True):
            assert abs(estimate - count) <= max(2, 0.05 * count)


def test_frequent_titles_are_included_and_rare_titles_excluded(spark, data_dir):
    estimated = {
        row[:2]: row[2]
        for row in plain.rows(tuning.approx_frequent_titles(spark, data_dir))
    }
    exact = plain.bag(plain.run_sql(data_dir, tuning_sql.EXACT_TITLE_COUNTS))
    assert estimated.keys() <= {row[:2] for row in exact}
    for level, title, count, n_contacts in exact:
        if (level, title) in estimated:
            assert count >= 0.005 * n_contacts
            assert abs(estimated[level, title] - count) <= math.ceil(0.002 * n_contacts)
        else:
            assert count < 0.01 * n_contacts


def test_revenue_quantile_rank_error_is_within_one_percent(spark, data_dir):
    revenues = dict(
        list(plain.bag(plain.run_sql(data_dir, tuning_sql.INDUSTRY_REVENUES)))
    )
    result = plain.rows(tuning.approx_revenue_quantiles(spark, data_dir))
    assert [row[0] for row in result] == sorted(revenues)
    for code, n_companies, n_below_floor, *estimates in result:
        group = revenues[code]
        assert (n_companies, n_below_floor) == (
            len(group),
            sum(r < 1_000_000 for r in group),
        )
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates, strict=True):
            assert estimate in group
            assert sum(r < estimate for r in group) <= (quantile + 0.01) * len(group)
            assert sum(r <= estimate for r in group) >= (quantile - 0.01) * len(group)


def test_fuzzy_lookup_recall_is_at_least_ninety_percent(spark, data_dir):
    resolved = plain.run_sql(data_dir, searches_sql.RESOLVE_COMPANY_IDS).to_pylist()
    unresolved = {row["row_num"] for row in resolved if row["matched_by"] == "none"}
    sql = "FROM companies WHERE country = 'US' AND is_defunct IS NOT TRUE"
    active = plain.run_sql(data_dir, sql)
    ids = active["company_id"].to_pylist()
    names = active["company_name"].combine_chunks()
    true_matches = set()
    for lookup in pq.read_table(f"{data_dir}/company_lookups.parquet").to_pylist():
        if lookup["row_num"] in unresolved:
            lookup_names = pa.array([lookup["company_name"]] * len(names), names.type)
            scores = zip(ids, score_batch(lookup_names, names).to_pylist(), strict=True)
            true_matches |= {
                (lookup["row_num"], n, score) for n, score in scores if score >= 90
            }

    suggested = plain.rows(searches.fuzzy_company_lookup(spark, data_dir))
    assert set(suggested) <= true_matches
    assert len({row[0] for row in suggested}) == len(suggested)
    assert len(suggested) >= 0.9 * len({row[0] for row in true_matches}) > 0


def test_fuzzy_lookup_matches_each_misspelling_type(table):
    # The company name and its misspellings are synthetic.
    name = "Harlowe Brightfield Kitchens Inc"
    misspellings = [
        "Harlowe Brightfeild Kitchens Inc",
        "Harlow eBrightfield Kitchens Inc",
        "Kitchens, Harlowe Brightfield",
        "Harlowe Brightfield Kitchens LLC",
        "Harlowe Britefield Kitchens Inc",
        "Marlow Brightfield Kitchens Inc",
    ]
    companies = table(
        "companies",
        dict(company_id=1, company_name=name, country="US", is_defunct=True),
        dict(company_id=2, company_name=name, country="US"),
    )
    lookup_names = [*misspellings, "Zenith Kitchens Inc", "---", None]
    lookups = table(
        "company_lookups", *(dict(company_name=text) for text in lookup_names)
    )
    result = suggest_companies(lookups, companies)
    suggested = plain.rows(result, "company_name", "company_id", "score")
    true_matches = [text for text in misspellings if plain.score(text, name) >= 90]
    assert len(true_matches) >= 5
    assert suggested == sorted(
        (text, 2, plain.score(text, name)) for text in true_matches
    )


def get_suggestions(table, names, lookup_names):
    rows = (
        dict(company_id=n, company_name=name, country="US")
        for n, name in enumerate(names)
    )
    lookups = table(
        "company_lookups", *(dict(company_name=text) for text in lookup_names)
    )
    matches = suggest_companies(lookups, table("companies", *rows)).collect()
    assert all(
        row.score == plain.score(row.company_name, names[row.company_id])
        for row in matches
    )
    return {row.company_name for row in matches if row.score >= 90}


def test_unrelated_company_with_shared_prefix_does_not_mask_match(table):
    # The company names and their misspellings are synthetic.
    names = ["Acme Dairy Pharmaceuticals", "Acme Dairy Trucking"]
    lookup_names = {
        "Acme Dairy Farmaceutical",
        "Harlowe Brightfield",
        "Harlowe Brightfield Kitchens",
        "Harlow Brightfeld Kitchens Group Inc",
        "Harlow Brightfield Kitchens Group",
        "The Old Acme Dairy Trucking Company of Springfield",
    }
    assert (
        get_suggestions(
            table, [*names, "Harlowe Brightfield Kitchens Group Inc"], lookup_names
        )
        == lookup_names
    )


def test_fuzzy_lookup_tolerates_two_typos_or_dropped_tokens_when_names_share_tokens(
    table,
):
    rng = random.Random(1)
    vocab = [
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(5, 9)))
        for _ in range(40)
    ]
    names = [" ".join([*rng.sample(vocab, 3), "Group", "Inc"]) for _ in range(3_000)]

    def add_typos(name):
        for pos in rng.sample(range(len(name) - 2), 2):
            name = name[:pos] + rng.choice(["", "x", name[pos] + "y"]) + name[pos + 1 :]
        return name

    typos = {add_typos(name) for name in names[:200]}
    partial_names = {" ".join(rng.sample(name.split(), 3)) for name in names[200:300]}
    matched = get_suggestions(table, names, typos | partial_names)
    names_array = pa.array(names)
    scores = {
        text: score_batch(pa.repeat(text, len(names)), names_array) for text in typos
    }
    true_matches = {text for text in typos if scores[text].to_numpy().max() >= 90}
    assert partial_names <= matched
    assert len(matched & true_matches) >= 0.9 * len(true_matches) > 100
