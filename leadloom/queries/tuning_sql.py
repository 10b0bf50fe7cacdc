"""DuckDB SQL equivalents of the tuning queries."""

from leadloom.queries.fragments_sql import (
    DISTINCT_CONTACTS,
    clean_zip,
    comma_items,
    match_key,
    miles,
)
from leadloom.queries.matching_sql import PROFILE_ADDRESS_SCORES, with_title_score
from leadloom.queries.searches_sql import (
    BRANCH_POINTS,
    COMPANIES_IN_INDUSTRIES,
    ELIGIBLE_CONTACTS,
)

_THRESHOLD = "unnest(range(50, 101, 5))::INTEGER AS threshold"

_SCORED_POOLS = with_title_score(f"""
SELECT target_id, titles, contact_id, company_id, job_title
FROM ({ELIGIBLE_CONTACTS}) JOIN ({COMPANIES_IN_INDUSTRIES}) USING (company_id)
JOIN targets USING (target_id)""")

TITLE_THRESHOLD_SWEEP = f"""
SELECT t.target_id, threshold, count(contact_id) AS n_contacts,
       count(DISTINCT company_id) AS n_companies
FROM (SELECT target_id, {_THRESHOLD} FROM targets WHERE len({comma_items("titles")}) > 0) t
LEFT JOIN ({_SCORED_POOLS}) p ON p.target_id = t.target_id AND title_score >= threshold
GROUP BY ALL"""

NEAR_MISS_TITLES = f"""
SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY n_contacts DESC, job_title)::INTEGER
          AS title_rank
FROM (SELECT target_id, job_title, title_score, count(*) AS n_contacts
      FROM ({_SCORED_POOLS}) WHERE title_score BETWEEN 60 AND 74 GROUP BY ALL)
QUALIFY title_rank <= 20"""

ADDRESS_THRESHOLD_SWEEP = f"""
SELECT threshold, count(*) FILTER (by_customer >= threshold) AS n_customers,
       count(*) FILTER (by_prospect >= threshold) AS n_prospects,
       count(*) FILTER (by_customer < threshold AND by_prospect < threshold) AS n_kept
FROM (SELECT {_THRESHOLD})
LEFT JOIN (SELECT coalesce(max(score) FILTER (kind IN ('service', 'billing')), 0) AS by_customer,
                  coalesce(max(score) FILTER (kind = 'prospect'), 0) AS by_prospect
           FROM profiles LEFT JOIN ({PROFILE_ADDRESS_SCORES}) USING (contact_id)
           GROUP BY contact_id) ON true
GROUP BY threshold"""

RADIUS_SWEEP = f"""
WITH whereabouts AS (
    SELECT contact_id, unnest([{clean_zip("zip")}, {clean_zip("hq_zip")}]) AS zip
    FROM contacts JOIN companies USING (company_id)
    SEMI JOIN ({ELIGIBLE_CONTACTS}) USING (contact_id)),
distances AS (
    SELECT branch_id, contact_id, {miles("b", "z")} AS miles
    FROM whereabouts JOIN zip_centroids z USING (zip)
    JOIN ({BRANCH_POINTS}) b ON z.lat BETWEEN b.lat - 2 AND b.lat + 2)
SELECT branch_id, radius_miles,
       count(DISTINCT contact_id) FILTER (miles <= radius_miles) AS n_contacts
FROM (SELECT branch_id, unnest([10, 25, 50, 75, 100]) AS radius_miles FROM branches)
LEFT JOIN distances USING (branch_id)
GROUP BY ALL"""

# Exact baselines for approx_frequent_titles and approx_revenue_quantiles.
EXACT_TITLE_COUNTS = f"""
SELECT *, sum(n_contacts) OVER (PARTITION BY management_level)::BIGINT AS n_people
FROM (SELECT management_level, {match_key("job_title")} AS title, count(*) AS n_contacts
      FROM ({DISTINCT_CONTACTS}) WHERE management_level IS NOT NULL AND title IS NOT NULL
      GROUP BY ALL)"""

INDUSTRY_REVENUES = f"""
SELECT industry_code, list(revenue) AS revenues
FROM (SELECT unnest({comma_items("industry_codes")}) AS industry_code, revenue FROM companies)
WHERE revenue IS NOT NULL GROUP BY ALL"""
