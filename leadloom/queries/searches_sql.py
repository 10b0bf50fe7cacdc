"""DuckDB SQL equivalents of the search queries."""

from leadloom.queries.fragments_sql import (
    DISTINCT_SIGNALS,
    IS_REACHABLE,
    MEETS_CONTACT_CRITERIA,
    clean_zip,
    comma_items,
    digits,
    match_key,
    miles,
)
from leadloom.queries.planning_sql import OPEN_REQUESTS

_SUITABLE_CONTACTS = f"SELECT DISTINCT * FROM contacts WHERE {MEETS_CONTACT_CRITERIA}"

ELIGIBLE_CONTACTS = f"""
SELECT contact_id, company_id, job_title, management_level, accuracy_score, revenue
FROM ({_SUITABLE_CONTACTS}) JOIN companies USING (company_id) WHERE revenue >= 1000000"""

REACHABLE_CONTACTS = f"""
SELECT DISTINCT contact_id, company_id, has_email, has_mobile_phone
FROM contacts WHERE {IS_REACHABLE}"""

COMPANIES_IN_INDUSTRIES = f"""
SELECT target_id, company_id, len(list_intersect(wanted, codes))::INTEGER AS n_shared
FROM (SELECT target_id, {comma_items("industry_codes")} AS wanted FROM targets)
JOIN (SELECT company_id, {comma_items("industry_codes")} AS codes FROM companies)
    ON len(wanted) = 0 OR list_has_any(wanted, codes)"""

BRANCH_POINTS = f"""
SELECT branch_id, lat, lon FROM branches JOIN zip_centroids ON zip = {clean_zip("branch_zip")}"""

BRANCH_ZIP_COVERAGE = f"""
SELECT branch_id, z.zip, {miles("b", "z")} AS miles
FROM ({BRANCH_POINTS}) b JOIN zip_centroids z ON z.lat BETWEEN b.lat - 1 AND b.lat + 1
WHERE miles <= 50"""

CONTACTS_WITHIN_RADIUS = f"""
SELECT branch_id, contact_id,
       CASE WHEN count(DISTINCT side) = 2 THEN 'both' ELSE min(side) END AS near_by,
       min(miles) AS miles
FROM (SELECT contact_id, 'person' AS side, {clean_zip("zip")} AS zip FROM contacts
      UNION ALL
      SELECT contact_id, 'hq', {clean_zip("hq_zip")}
      FROM contacts JOIN companies USING (company_id))
JOIN ({BRANCH_ZIP_COVERAGE}) USING (zip)
GROUP BY branch_id, contact_id"""

TERRITORY_CANDIDATES = f"""
SELECT branch_id, target_id, contact_id, company_id, job_title
FROM ({OPEN_REQUESTS})
JOIN ({CONTACTS_WITHIN_RADIUS}) USING (branch_id)
JOIN ({ELIGIBLE_CONTACTS}) USING (contact_id)
JOIN ({COMPANIES_IN_INDUSTRIES}) USING (target_id, company_id)
WHERE pull = 'territory'"""

QUALIFYING_SIGNALS = """
SELECT DISTINCT signal_id, company_id, topic, signal_score, audience_strength, signal_date
FROM intent_signals
WHERE topic IN ('Commercial Pest Control', 'Office Pest Control')
  AND audience_strength IN ('A', 'B') AND signal_score >= 80
  AND signal_date BETWEEN DATE '2022-08-21' AND DATE '2022-10-31'"""

ROUTED_SIGNALS = f"""
SELECT branch_id, target_id, signal_id, company_id, signal_score, signal_date
FROM ({QUALIFYING_SIGNALS})
JOIN (SELECT company_id, {clean_zip("hq_zip")} AS zip FROM companies WHERE country = 'US')
    USING (company_id)
JOIN ({BRANCH_ZIP_COVERAGE}) USING (zip)
JOIN ({OPEN_REQUESTS}) USING (branch_id)
JOIN ({COMPANIES_IN_INDUSTRIES}) USING (target_id, company_id)
WHERE pull = 'intent'"""

_RANKED_SIGNALS = f"""
SELECT *, row_number() OVER (PARTITION BY branch_id, target_id
                             ORDER BY signal_score DESC, signal_id)::INTEGER AS signal_rank
FROM ({ROUTED_SIGNALS})"""

TOP_REQUEST_SIGNALS = f"""
SELECT * EXCLUDE (signal_date) FROM ({_RANKED_SIGNALS}) WHERE signal_rank <= 250"""

INTENT_COMPANIES = f"""
SELECT branch_id, target_id, company_id, company_name, count(*) AS n_signals,
       max(signal_score) AS best_score, max(signal_date) AS last_signal_date
FROM ({_RANKED_SIGNALS}) JOIN companies USING (company_id)
WHERE signal_rank <= 250 GROUP BY ALL"""


def build_intent_candidates_sql(signals_per_request: int) -> str:
    """Build SQL for the qualifying contacts at companies with each request's top signals."""
    return f"""
SELECT DISTINCT branch_id, target_id, contact_id, company_id, job_title
FROM ({_RANKED_SIGNALS}) JOIN ({_SUITABLE_CONTACTS}) USING (company_id)
WHERE signal_rank <= {signals_per_request}"""


INTENT_CANDIDATES = build_intent_candidates_sql(250)

SEARCH_PAGES = f"""
SELECT branch_id, target_id, pull, company_id, (skipped // page_size + 1)::INTEGER AS page,
       (skipped % page_size + 1)::INTEGER AS position, contact_id
FROM (SELECT *, 'territory' AS pull, 50 AS page_size,
             row_number() OVER (PARTITION BY branch_id, target_id
                                ORDER BY contact_id) - 1 AS skipped
      FROM ({TERRITORY_CANDIDATES})
      UNION ALL
      SELECT *, 'intent', 20,
             row_number() OVER (PARTITION BY branch_id, target_id, company_id
                                ORDER BY contact_id) - 1
      FROM ({INTENT_CANDIDATES}))
WHERE skipped < 30 * page_size"""

ACCOUNT_CONTACT_MATCHES = f"""
WITH asked AS MATERIALIZED (
    SELECT list_row_id, radius_miles, {clean_zip("zip")} AS wanted_zip,
           {comma_items("industry_codes")} AS codes, {comma_items("lower(titles)")} AS titles,
           {match_key("company_name")} AS company, {match_key("email")} AS email,
           {match_key("full_name")} AS name, {digits("phone")} AS number,
           {match_key("phone")} IS NULL AS any_number
    FROM account_list),
offered AS MATERIALIZED (
    SELECT contact_id, company_id, job_title, {clean_zip("zip")} AS own_zip,
           {clean_zip("hq_zip")} AS head_zip, {comma_items("industry_codes")} AS codes,
           {match_key("company_name")} AS company, {match_key("email")} AS email,
           {match_key("full_name")} AS name, {digits("phone")} AS number
    FROM ({_SUITABLE_CONTACTS}) JOIN companies USING (company_id) WHERE revenue >= 1000000),
anywhere AS MATERIALIZED (
    SELECT list_row_id, radius_miles, wanted_zip,
           contact_id, company_id, job_title, own_zip, head_zip
    FROM asked a JOIN offered p
      ON (a.company IS NULL OR a.company = p.company) AND (a.email IS NULL OR a.email = p.email)
     AND (a.name IS NULL OR a.name = p.name) AND (a.any_number OR a.number = p.number)
     AND (len(a.codes) = 0 OR list_has_any(a.codes, p.codes))
    WHERE len(a.titles) = 0
       OR len([1 FOR part IN a.titles IF contains(lower(job_title), part)]) > 0)
SELECT list_row_id, contact_id, company_id, job_title
FROM anywhere
LEFT JOIN zip_centroids centre ON centre.zip = wanted_zip
LEFT JOIN zip_centroids own ON own.zip = own_zip
LEFT JOIN zip_centroids head ON head.zip = head_zip
WHERE CASE WHEN wanted_zip IS NULL THEN true
           WHEN radius_miles IS NULL THEN wanted_zip IN (own_zip, head_zip)
           ELSE least({miles("centre", "own")}, {miles("centre", "head")}) <= radius_miles
      END"""

ACCOUNT_CRITERIA_MATCHES = f"""
SELECT list_row_id, count(contact_id) AS n_contacts, count(DISTINCT company_id) AS n_companies,
       min(contact_id) AS first_contact_id
FROM account_list LEFT JOIN ({ACCOUNT_CONTACT_MATCHES}) USING (list_row_id) GROUP BY ALL"""

RESOLVE_COMPANY_IDS = f"""
SELECT row_num, keyword, n_candidates, coalesce(by_keyword, by_name) AS company_id,
       CASE WHEN by_keyword IS NOT NULL THEN 'keyword' WHEN by_name IS NOT NULL THEN 'name'
            ELSE 'none' END AS matched_by
FROM (SELECT row_num, keyword, count(company_id) AS n_candidates, min(company_id) AS by_name,
             min(company_id) FILTER (contains(lower(industry_keywords), lower(keyword)))
                 AS by_keyword
      FROM (SELECT *, nullif(trim(split_part(industry, ',', 2), ' '), '') AS keyword
            FROM company_lookups) l
      LEFT JOIN (FROM companies WHERE country = 'US' AND is_defunct IS NOT TRUE) c
          ON {match_key("l.company_name")} = {match_key("c.company_name")}
      GROUP BY ALL)"""

WEEKLY_INTENT_SURGES = f"""
WITH weeks AS (
    SELECT company_id, topic, date_trunc('week', signal_date)::DATE AS week_start,
           count(*) AS n_signals, max(signal_score) AS best_score
    FROM ({DISTINCT_SIGNALS})
    WHERE company_id IS NOT NULL AND topic IS NOT NULL AND signal_date IS NOT NULL GROUP BY ALL)
SELECT w.company_id, w.topic, w.week_start, w.n_signals,
       coalesce(sum(p.n_signals), 0)::BIGINT AS n_prior, w.best_score
FROM weeks w LEFT JOIN weeks p ON p.company_id = w.company_id AND p.topic = w.topic
    AND p.week_start BETWEEN w.week_start - 28 AND w.week_start - 7
GROUP BY ALL HAVING w.n_signals >= 3 AND 2 * w.n_signals >= n_prior"""
