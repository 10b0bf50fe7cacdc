"""DuckDB reference SQL for the input queries."""

from leadloom.queries.fragments_sql import (
    DISTINCT_CONTACTS,
    IS_REACHABLE,
    clean_zip,
    first_word,
    match_key,
    with_token_set_score,
)
from leadloom.sources.schemas import PROFILE_FIELDS

READ_TARGETS_CSV = """
SELECT row_number() OVER (ORDER BY target_id) AS file_order, region_id,
       nullif(pull_type, '') AS pull_type, nullif(industry, '') AS industry,
       nullif(industry_codes, '') AS industry_codes, nullif(titles, '') AS titles,
       pct, contacts_per_site
FROM targets"""

READ_BRANCHES_CSV = f"""
SELECT branch_id, region_id, nullif(branch_zip, '') AS branch_zip, am_count,
       {clean_zip("branch_zip")} AS zip
FROM branches"""

NORMALIZE_ZIPS = f"""
SELECT source, raw_zip, {clean_zip("raw_zip")} AS zip, count(*) AS n_rows
FROM (SELECT 'branches.branch_zip' AS source, branch_zip AS raw_zip FROM branches
      UNION ALL SELECT 'companies.hq_zip', hq_zip FROM companies
      UNION ALL SELECT 'contacts.zip', zip FROM contacts
      UNION ALL SELECT 'profiles.zip', zip FROM profiles
      UNION ALL SELECT 'customer_sites.service_zip', service_zip FROM customer_sites
      UNION ALL SELECT 'customer_sites.billing_zip', billing_zip FROM customer_sites
      UNION ALL SELECT 'prospects.zip', zip FROM prospects)
WHERE raw_zip IS NOT NULL GROUP BY source, raw_zip"""

COMPANY_ID_FROM_TEXT = r"""
SELECT contact_id,
       try_cast(regexp_extract(company_text, '''id'':[\t-\r ]*([0-9]+)', 1) AS BIGINT) AS parsed_id,
       parsed_id = company_id AS agrees
FROM profiles"""

ENRICH_CONTACTS = f"""
SELECT {", ".join(PROFILE_FIELDS)}
FROM profiles LEFT JOIN profile_details USING (contact_id)
WHERE contact_id IN (SELECT contact_id FROM contacts WHERE {IS_REACHABLE})"""

EXPORT_ENRICHED_CSV = f"""
SELECT contact_id, nullif(job_title, '') AS job_title, nullif(street, '') AS street,
       nullif(zip, '') AS zip, nullif(company_name, '') AS company_name,
       direct_phone_do_not_call, len(employment_history)::INTEGER AS n_jobs,
       company_description_list
FROM ({ENRICH_CONTACTS})"""

_CONTACT_PROFILE_COMPARISON = f"""
SELECT contact_id, coalesce(c.company_id != p.company_id, false) AS company_changed,
       coalesce({clean_zip("c.zip")} != {clean_zip("p.zip")}, false) AS zip_changed,
       coalesce({match_key("c.email")} != {match_key("p.email")}, false) AS email_changed,
       c.job_title AS old_title, p.job_title AS new_title, person_has_moved
FROM ({DISTINCT_CONTACTS}) c JOIN profiles p USING (contact_id)"""

CONTACT_PROFILE_CONFLICTS = f"""
SELECT contact_id, company_changed, zip_changed, email_changed,
       coalesce(old_title != new_title AND score < 75, false) AS title_changed, person_has_moved
FROM ({with_token_set_score(_CONTACT_PROFILE_COMPARISON, "old_title", "new_title")})
WHERE company_changed OR zip_changed OR email_changed OR title_changed"""


def _build_check_query(subject: str, rule: str, valid_condition: str) -> str:
    return f"""
SELECT '{subject}' AS subject, '{rule}' AS rule, count(*) AS n_rows,
       count(*) FILTER (({valid_condition}) IS NOT TRUE) AS n_bad
FROM {subject.partition(".")[0]}"""


def _zip_centroid_check(subject: str) -> str:
    return _build_check_query(
        subject, "unplaced", f"{clean_zip(subject)} IN (SELECT zip FROM zip_centroids)"
    )


def _matchable_address_check(subject: str, zip_column: str) -> str:
    valid_condition = (
        f"{first_word(subject)} IS NOT NULL AND {clean_zip(zip_column)} IS NOT NULL"
    )
    return _build_check_query(subject, "unmatchable", valid_condition)


def _foreign_key_check(subject: str, parent_table: str) -> str:
    column = subject.partition(".")[2]
    return _build_check_query(
        subject, "dangling", f"{subject} IN (SELECT {column} FROM {parent_table})"
    )


VALIDATE_INPUTS = " UNION ALL ".join(
    [
        _zip_centroid_check("branches.branch_zip"),
        _zip_centroid_check("companies.hq_zip"),
        _zip_centroid_check("contacts.zip"),
        _matchable_address_check("profiles.street", "zip"),
        _matchable_address_check("customer_sites.service_address", "service_zip"),
        _matchable_address_check("prospects.street", "zip"),
        _foreign_key_check("contacts.company_id", "companies"),
        _foreign_key_check("intent_signals.company_id", "companies"),
        _foreign_key_check("contacts.contact_id", "profiles"),
        _foreign_key_check("branches.region_id", "targets"),
        _foreign_key_check("targets.region_id", "branches"),
        _build_check_query("branches.am_count", "bad_number", "am_count >= 0"),
        _build_check_query(
            "targets.pct", "bad_number", "NOT isnan(pct) AND pct BETWEEN 0 AND 100"
        ),
    ]
)
