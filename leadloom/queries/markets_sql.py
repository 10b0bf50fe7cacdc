"""DuckDB reference SQL for the market queries."""

from leadloom.queries.fragments_sql import clean_zip, miles
from leadloom.queries.matching_sql import MATCHBACK_AUDIT
from leadloom.queries.planning_sql import PLAN_REQUESTS
from leadloom.queries.searches_sql import (
    BRANCH_POINTS,
    COMPANIES_IN_INDUSTRIES,
    CONTACTS_WITHIN_RADIUS,
    ELIGIBLE_CONTACTS,
)

BRANCH_MARKETS = (
    f"FROM ({ELIGIBLE_CONTACTS}) JOIN ({CONTACTS_WITHIN_RADIUS}) USING (contact_id)"
)

ASSIGN_NEAREST_BRANCH = f"""
SELECT contact_id, branch_id, miles, count(branch_id) OVER (PARTITION BY contact_id) AS n_branches
FROM ({ELIGIBLE_CONTACTS}) LEFT JOIN ({CONTACTS_WITHIN_RADIUS}) USING (contact_id)
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY miles, branch_id) = 1"""

TERRITORY_OVERLAP = f"""
WITH market AS (
    SELECT branch_id, contact_id, count(*) OVER (PARTITION BY branch_id) AS n
    FROM ({BRANCH_MARKETS}))
SELECT a.branch_id AS branch_a, b.branch_id AS branch_b, a.n AS n_a, b.n AS n_b,
       count(*) AS n_shared, count(*) / (a.n + b.n - count(*)) AS overlap
FROM market a JOIN market b ON a.contact_id = b.contact_id AND a.branch_id < b.branch_id
GROUP BY a.branch_id, b.branch_id, a.n, b.n"""

UNCOVERED_MARKETS = f"""
SELECT zip, n_contacts, n_companies, branch_id AS nearest_branch_id, {miles("b", "z")} AS miles
FROM (SELECT {clean_zip("zip")} AS zip, count(DISTINCT contact_id) AS n_contacts,
             count(DISTINCT company_id) AS n_companies
      FROM contacts SEMI JOIN ({ELIGIBLE_CONTACTS}) USING (contact_id)
      ANTI JOIN ({CONTACTS_WITHIN_RADIUS}) USING (contact_id) GROUP BY 1)
JOIN zip_centroids z USING (zip) LEFT JOIN ({BRANCH_POINTS}) b ON true
QUALIFY row_number() OVER (PARTITION BY zip ORDER BY miles, branch_id) = 1"""

MARKET_PENETRATION = f"""
SELECT branch_id, target_id, count(verdict) AS n_people,
       count(*) FILTER (verdict IN ('service', 'billing')) AS n_customers,
       count(*) FILTER (verdict = 'prospect') AS n_prospects,
       count(*) FILTER (verdict = 'new') AS n_new,
       n_customers / nullif(n_people, 0) AS customer_share
FROM ({PLAN_REQUESTS})
LEFT JOIN (FROM ({BRANCH_MARKETS}) JOIN ({COMPANIES_IN_INDUSTRIES}) USING (company_id)
           JOIN ({MATCHBACK_AUDIT}) USING (contact_id)) USING (branch_id, target_id)
GROUP BY branch_id, target_id"""

# The exact distinct counts that approx_market_reach estimates.
EXACT_MARKET_REACH = f"""
SELECT level, area_id, count(DISTINCT contact_id) AS n_contacts,
       count(DISTINCT company_id) AS n_companies
FROM (SELECT contact_id, company_id, unnest(['branch', 'region', 'all']) AS level,
             unnest([branch_id, region_id, 0]) AS area_id
      FROM ({BRANCH_MARKETS}) JOIN branches USING (branch_id))
WHERE area_id IS NOT NULL GROUP BY ALL"""
