"""Test that non-matching company names with a long common suffix are not shuffled as pairs."""

import random
from string import ascii_lowercase

from leadloom.operators.companies import suggest_companies
from tests import plain


def test_pairs_sharing_only_a_suffix_are_not_shuffled(table, most_moved):
    # The company names are synthetic test data.
    rng = random.Random(5)
    prefixes = ("".join(rng.choices(ascii_lowercase, k=14)) for _ in range(1_200))
    names = [f"{prefix} Worldwide Trucking Company" for prefix in prefixes]
    companies = [
        dict(company_id=n, company_name=names[n], country="US") for n in range(600)
    ]
    lookups = [dict(row_num=n, company_name=names[n]) for n in range(600, 1_200)]
    lookups.append(dict(row_num=0, company_name=f"00{names[7][2:]}"))
    suggestions_df = suggest_companies(
        table("company_lookups", *lookups), table("companies", *companies)
    )
    assert plain.rows(suggestions_df, "row_num", "company_id") == [(0, 7)]
    assert most_moved["shuffle"] < 60 * len(names)
