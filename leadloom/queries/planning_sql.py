"""DuckDB SQL equivalents of the planning queries."""

from leadloom.queries.fragments_sql import clean_zip

_TOTAL_AM_COUNT = "(SELECT coalesce(sum(am_count), 0)::BIGINT FROM branches)"

REGION_TARGETS = """
SELECT region_id, target_id, industry, industry_codes, titles, pct, contacts_per_site,
       CASE first_value(pull_type) OVER (PARTITION BY region_id ORDER BY target_id)
            WHEN 'MHA' THEN 'territory' ELSE 'intent' END AS pull
FROM targets WHERE region_id IS NOT NULL"""

REGION_BRANCHES = f"""
SELECT region_id, branch_id, {clean_zip("branch_zip")} AS zip, am_count
FROM branches WHERE region_id IS NOT NULL"""

PLAN_REQUESTS = f"""
SELECT region_id, branch_id, target_id, pull, zip,
       CASE WHEN {_TOTAL_AM_COUNT} > 0 AND isfinite(exact) AND exact > 0 THEN floor(exact) ELSE 0
       END::BIGINT AS quota
FROM (SELECT *, pct * (am_count::DOUBLE / {_TOTAL_AM_COUNT} * 2000) / 100 AS exact
      FROM ({REGION_BRANCHES}) JOIN ({REGION_TARGETS}) USING (region_id))"""

BRANCH_QUOTAS = f"""
SELECT branch_id, region_id, am_count, {_TOTAL_AM_COUNT} AS total_am_count,
       CASE WHEN {_TOTAL_AM_COUNT} > 0 THEN am_count::DOUBLE / {_TOTAL_AM_COUNT} * 2000 END AS branch_quota,
       coalesce(allotted, 0)::BIGINT AS allotted
FROM branches
LEFT JOIN (SELECT branch_id, sum(quota) AS allotted FROM ({PLAN_REQUESTS}) GROUP BY ALL)
    USING (branch_id)"""

OPEN_REQUESTS = f"SELECT * EXCLUDE (zip) FROM ({PLAN_REQUESTS}) WHERE quota > 0"
