"""DuckDB SQL equivalents of the selection queries."""

from leadloom.queries.planning_sql import OPEN_REQUESTS, PLAN_REQUESTS
from leadloom.queries.pulls_sql import (
    FLAGGED_CANDIDATES,
    TITLE_SCORE_ORDER,
    MONTHLY_LEAD_PULL,
    PASSES_SCREENING,
    PASSING_CANDIDATES,
)

RANKED_CANDIDATES = f"""
SELECT branch_id, target_id, contact_id, company_id, title_score,
       row_number() OVER (colleagues ORDER BY {TITLE_SCORE_ORDER}) AS score_rank,
       row_number() OVER (colleagues ORDER BY contact_id DESC) AS last_seen_rank
FROM ({PASSING_CANDIDATES}) WINDOW colleagues AS (PARTITION BY branch_id, target_id, company_id)"""

RUNNERS_UP = f"""
SELECT r.* EXCLUDE (last_seen_rank), l.contact_id IS NOT NULL AS company_served
FROM ({RANKED_CANDIDATES}) r
LEFT JOIN ({MONTHLY_LEAD_PULL}) l USING (branch_id, target_id, company_id)
WHERE r.contact_id IS DISTINCT FROM l.contact_id"""

FULFILMENT_REPORT = f"""
SELECT r.region_id, branch_id, target_id, r.pull, industry, industry_codes, quota AS requested,
       count(contact_id) AS delivered, quota - count(contact_id) AS shortfall
FROM ({PLAN_REQUESTS}) r JOIN targets USING (target_id)
LEFT JOIN ({MONTHLY_LEAD_PULL}) USING (branch_id, target_id)
GROUP BY r.region_id, branch_id, target_id, r.pull, industry, industry_codes, quota"""

SELECTION_FUNNEL = f"""
SELECT branch_id, target_id, pull, quota, count(contact_id) AS n_found,
       count(*) FILTER (is_titled) AS n_titled,
       count(*) FILTER (is_titled AND is_reachable) AS n_reachable,
       count(*) FILTER (is_titled AND is_reachable AND is_enriched) AS n_enriched,
       count(*) FILTER (is_titled AND is_reachable AND is_enriched AND NOT is_customer)
           AS n_not_customer,
       count(*) FILTER ({PASSES_SCREENING}) AS n_not_prospect,
       count(DISTINCT company_id) FILTER ({PASSES_SCREENING}) AS n_winners,
       least(n_winners, quota) AS n_leads
FROM ({OPEN_REQUESTS}) LEFT JOIN ({FLAGGED_CANDIDATES}) USING (branch_id, target_id)
GROUP BY branch_id, target_id, pull, quota"""

SHARED_LEADS = f"""
SELECT contact_id, company_id, count(*) AS n_requests, count(DISTINCT region_id) AS n_regions,
       list(DISTINCT branch_id ORDER BY branch_id) AS branch_ids
FROM ({MONTHLY_LEAD_PULL}) GROUP BY ALL HAVING n_requests > 1"""

REALLOCATE_UNUSED_QUOTA = f"""
WITH filled AS MATERIALIZED (
    SELECT branch_id, target_id, quota, n_winners AS supply, n_leads FROM ({SELECTION_FUNNEL})),
turns AS (SELECT *, unnest(range(supply - n_leads)) AS turn FROM filled),
dealt AS (
    SELECT branch_id, target_id, turn FROM turns
    QUALIFY row_number() OVER (ORDER BY turn, quota DESC, branch_id, target_id)
            <= 2000 - (SELECT sum(n_leads) FROM filled))
SELECT branch_id, target_id, quota, supply, n_leads + count(turn) AS granted
FROM filled LEFT JOIN dealt USING (branch_id, target_id)
GROUP BY branch_id, target_id, quota, supply, n_leads"""
