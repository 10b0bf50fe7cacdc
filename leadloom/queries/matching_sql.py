"""DuckDB reference SQL for the matching queries."""

from leadloom.queries.fragments_sql import (
    IS_REACHABLE,
    clean_zip,
    comma_items,
    digits,
    first_word,
    match_key,
    with_token_set_score,
)
from leadloom.queries.searches_sql import (
    BRANCH_ZIP_COVERAGE,
    ELIGIBLE_CONTACTS,
    QUALIFYING_SIGNALS,
)

_TITLE_PAIRS = f"""
FROM (SELECT DISTINCT job_title FROM contacts WHERE job_title IS NOT NULL),
     (SELECT DISTINCT unnest({comma_items("titles")}) AS wanted_title FROM targets)"""

TOKEN_SET_SCORES = with_token_set_score(_TITLE_PAIRS, "wanted_title", "job_title")

MATCH_TITLES = f"""
SELECT contact_id, job_title, wanted_title, score AS title_score
FROM (SELECT DISTINCT contact_id, job_title FROM contacts)
JOIN ({TOKEN_SET_SCORES}) USING (job_title)
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY score DESC, wanted_title) = 1
    AND score >= 75"""


def with_title_score(source_sql: str) -> str:
    """Return SQL that adds each row's best ``job_title`` score against its ``titles`` list."""
    pairs_sql = "SELECT DISTINCT job_title, wanted_title FROM wished"
    return f"""
WITH rated AS MATERIALIZED ({source_sql}),
wished AS MATERIALIZED (
    SELECT *, unnest({comma_items("titles")}) AS wanted_title
    FROM (SELECT DISTINCT coalesce(job_title, '') AS job_title, titles FROM rated)),
best AS MATERIALIZED (
    SELECT job_title, titles, max(score) AS title_score
    FROM wished JOIN ({with_token_set_score(pairs_sql, "wanted_title", "job_title")}) USING (job_title, wanted_title)
    GROUP BY ALL)
SELECT rated.*, title_score FROM rated
LEFT JOIN best ON best.job_title = coalesce(rated.job_title, '') AND best.titles = rated.titles"""


_SITE_ADDRESSES = (
    "SELECT customer_id, service_address, billing_address FROM customer_sites"
)

FLAG_ADDRESS_MATCHES = f"""
SELECT *, coalesce({first_word("service_address")} = {first_word("billing_address")}
                   AND score >= 75, false) AS is_match
FROM ({with_token_set_score(_SITE_ADDRESSES, "service_address", "billing_address")})"""

_KNOWN_PLACES = f"""
SELECT kind, owner_id, {clean_zip("zip")} AS zip, address FROM (
    SELECT 'prospect' AS kind, prospect_id AS owner_id, zip, street AS address FROM prospects
    UNION SELECT 'service', customer_id, service_zip, service_address FROM customer_sites
    UNION SELECT 'billing', customer_id, billing_zip, billing_address FROM customer_sites
    UNION SELECT 'legacy_billing', customer_id, service_zip, billing_address FROM customer_sites)"""


def score_against_known_places(source_sql: str) -> str:
    """Return SQL scoring ``street`` against known addresses, blocking on ZIP and first word."""
    pairs_sql = f"""
SELECT r.* EXCLUDE (zip), k.* FROM ({source_sql}) r JOIN ({_KNOWN_PLACES}) k
    ON {clean_zip("r.zip")} = k.zip AND {first_word("street")} = {first_word("address")}"""
    return with_token_set_score(pairs_sql, "street", "address")


PROFILE_ADDRESS_SCORES = score_against_known_places(
    "SELECT contact_id, company_id, street, zip FROM profiles"
)

_PROFILE_HITS = f"FROM ({PROFILE_ADDRESS_SCORES}) WHERE score >= 75"

ADDRESS_MATCH_PAIRS = f"""
SELECT contact_id, owner_id AS prospect_id, zip, score
FROM ({_PROFILE_HITS}) WHERE kind = 'prospect'"""

_PROFILE_ZIPS = f"SELECT {clean_zip('profiles.zip')} FROM profiles"

CUSTOMERS_IN_LEAD_ZIPS = f"""
FROM (SELECT customer_id, {clean_zip("service_zip")} AS service_zip, service_address,
             {clean_zip("billing_zip")} AS billing_zip, billing_address FROM customer_sites)
WHERE service_zip IN ({_PROFILE_ZIPS}) OR billing_zip IN ({_PROFILE_ZIPS})"""

PROSPECTS_IN_LEAD_ZIPS = f"""
FROM (SELECT prospect_id, {clean_zip("zip")} AS zip, street FROM prospects)
WHERE zip IN ({_PROFILE_ZIPS})"""

MATCHBACK_AUDIT = f"""
SELECT *, CASE WHEN service_hit THEN 'service' WHEN billing_hit THEN 'billing'
               WHEN prospect_hit THEN 'prospect' ELSE 'new' END AS verdict
FROM (SELECT contact_id,
             count(*) FILTER (kind = 'service') > 0 AS service_hit,
             count(*) FILTER (kind = 'billing') > 0 AS billing_hit,
             count(*) FILTER (kind = 'legacy_billing') > 0 AS legacy_billing_hit,
             count(*) FILTER (kind = 'prospect') > 0 AS prospect_hit
      FROM profiles LEFT JOIN ({_PROFILE_HITS}) USING (contact_id) GROUP BY ALL)"""

_AUDITED_PROFILES = f"""
SELECT contact_id, company_id, street, {clean_zip("zip")} AS zip
FROM profiles JOIN ({MATCHBACK_AUDIT}) USING (contact_id)"""

SUPPRESS_PROSPECTS = f"{_AUDITED_PROFILES} WHERE NOT prospect_hit"

SUPPRESS_CUSTOMERS = f"{_AUDITED_PROFILES} WHERE NOT service_hit AND NOT billing_hit"

DOUBTFUL_SUPPRESSIONS = f"""
SELECT contact_id, zip, street, kind, address AS known_address, score
FROM ({_PROFILE_HITS}) WHERE kind != 'legacy_billing'
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY score DESC, kind, address) = 1
    AND score < 90"""

CONVERTED_PROSPECTS = f"""
SELECT prospect_id, owner_id AS customer_id, kind AS matched_by, score,
       count(DISTINCT owner_id) OVER (PARTITION BY prospect_id) AS n_customers
FROM ({score_against_known_places("FROM prospects")}) WHERE score >= 75 AND kind IN ('service', 'billing')
QUALIFY row_number() OVER (PARTITION BY prospect_id ORDER BY score DESC, kind DESC, owner_id) = 1"""

CUSTOMER_INTENT_ALERTS = f"""
FROM (SELECT company_id, count(*) AS n_signals, max(signal_score) AS best_score,
             max(signal_date) AS last_signal_date
      FROM ({QUALIFYING_SIGNALS}) GROUP BY ALL)
JOIN (SELECT company_id, count(DISTINCT contact_id) AS n_people,
             count(DISTINCT owner_id) AS n_customers
      FROM ({_PROFILE_HITS}) WHERE kind IN ('service', 'billing') GROUP BY ALL)
    USING (company_id)"""

_SPELLING_PAIRS = f"""
SELECT zip, a.address AS here, b.address AS there FROM spelled a JOIN spelled b USING (zip)
WHERE {first_word("a.address")} = {first_word("b.address")}"""

ADDRESS_CLUSTERS = f"""
WITH RECURSIVE spelled AS MATERIALIZED (
    SELECT DISTINCT zip, address FROM ({_KNOWN_PLACES})
    WHERE kind != 'legacy_billing' AND zip IS NOT NULL AND {first_word("address")} IS NOT NULL),
links AS MATERIALIZED (FROM ({with_token_set_score(_SPELLING_PAIRS, "here", "there")}) WHERE score >= 75),
reached AS (
    SELECT zip, address, address AS here FROM spelled
    UNION SELECT zip, address, there FROM reached JOIN links USING (zip, here))
SELECT zip, address, min(here) AS cluster_address, count(*) AS cluster_size
FROM reached GROUP BY ALL"""

DUPLICATE_CONTACT_CLUSTERS = f"""
WITH RECURSIVE people AS MATERIALIZED (
    SELECT DISTINCT contact_id, {match_key("email")} AS email, {match_key("full_name")} AS name,
                    {digits("phone")} AS number FROM contacts),
links AS MATERIALIZED (FROM (
    SELECT a.contact_id AS here, b.contact_id AS there FROM people a JOIN people b USING (email)
    UNION SELECT a.contact_id, b.contact_id FROM people a JOIN people b USING (name, number))),
reached AS (
    SELECT contact_id, contact_id AS here FROM people
    UNION SELECT contact_id, there FROM reached JOIN links USING (here))
SELECT contact_id, min(here) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL"""

LINK_CUSTOMERS_TO_COMPANIES = f"""
WITH linked AS (
    SELECT owner_id AS customer_id, company_id, count(DISTINCT (zip, address)) AS n_places,
           count(DISTINCT contact_id) AS n_people
    FROM ({_PROFILE_HITS}) SEMI JOIN companies USING (company_id)
    WHERE kind IN ('service', 'billing') GROUP BY ALL),
best AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS n_companies FROM linked
    QUALIFY row_number() OVER (PARTITION BY customer_id
                               ORDER BY n_places DESC, n_people DESC, company_id) = 1)
SELECT customer_id, coalesce(n_companies, 0) AS n_companies, company_id,
       coalesce(n_places, 0) AS n_places, coalesce(n_people, 0) AS n_people,
       company_name, industry_codes, revenue
FROM (SELECT DISTINCT customer_id FROM customer_sites)
LEFT JOIN best USING (customer_id) LEFT JOIN companies USING (company_id)"""

PROSPECT_CALL_LIST = f"""
WITH callable AS (
    SELECT prospect_id, pairs.zip, contact_id, title_score,
           count(*) OVER (PARTITION BY prospect_id) AS n_people
    FROM ({ADDRESS_MATCH_PAIRS}) pairs JOIN ({MATCH_TITLES}) USING (contact_id)
    SEMI JOIN ({ELIGIBLE_CONTACTS}) USING (contact_id)
    SEMI JOIN (FROM contacts WHERE {IS_REACHABLE}) USING (contact_id)
    SEMI JOIN ({SUPPRESS_CUSTOMERS}) USING (contact_id)
    ANTI JOIN ({CONVERTED_PROSPECTS}) USING (prospect_id)
    QUALIFY row_number() OVER (PARTITION BY prospect_id ORDER BY title_score DESC, contact_id) = 1),
nearest AS (
    SELECT zip, first(branch_id ORDER BY miles, branch_id) AS branch_id
    FROM ({BRANCH_ZIP_COVERAGE}) GROUP BY zip),
interest AS (SELECT company_id, count(*) AS n FROM ({QUALIFYING_SIGNALS}) GROUP BY ALL)
SELECT prospect_id, c.zip, branch_id, n_people, contact_id, title_score, p.company_id,
       job_title, email, phone, direct_phone_do_not_call, coalesce(n, 0) AS n_signals
FROM callable c JOIN profiles p USING (contact_id)
LEFT JOIN nearest ON nearest.zip = c.zip LEFT JOIN interest ON interest.company_id = p.company_id"""
