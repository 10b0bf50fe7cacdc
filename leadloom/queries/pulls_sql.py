"""DuckDB SQL equivalents of the lead pull queries."""

from leadloom.queries.fragments_sql import DISTINCT_CONTACTS, IS_REACHABLE, clean_zip
from leadloom.queries.matching_sql import score_against_known_places, with_title_score
from leadloom.queries.planning_sql import OPEN_REQUESTS
from leadloom.queries.responses_sql import (
    LATEST_ENRICHMENTS,
    ORDER_BY_LATEST,
    CONTACT_SEARCH_RECORDS,
    UPSERT_PROFILES,
)
from leadloom.queries.searches_sql import (
    ACCOUNT_CONTACT_MATCHES,
    INTENT_CANDIDATES,
    SEARCH_PAGES,
    TERRITORY_CANDIDATES,
    build_intent_candidates_sql,
)

PASSES_SCREENING = (
    "is_titled AND is_reachable AND is_enriched AND NOT is_customer AND NOT is_prospect"
)
TITLE_SCORE_ORDER = "title_score DESC, contact_id"

_CONTACT_CHANNELS = (
    f"SELECT contact_id, has_email, has_mobile_phone FROM ({DISTINCT_CONTACTS})"
)


def _with_screening_flags(
    candidates: str, profiles: str = "FROM profiles", billing: str = "billing"
) -> str:
    """Add one flag per screening check. The input needs contact channel columns and ``titles``."""
    return f"""
WITH enriched AS MATERIALIZED (SELECT contact_id, street, zip FROM ({profiles})),
hit AS MATERIALIZED (FROM ({score_against_known_places("FROM enriched")}) WHERE score >= 75)
SELECT *, coalesce(title_score >= 75, true) AS is_titled, {IS_REACHABLE} AS is_reachable,
       contact_id IN (SELECT contact_id FROM enriched) AS is_enriched,
       contact_id IN (SELECT contact_id FROM hit WHERE kind IN ('service', '{billing}'))
           AS is_customer,
       contact_id IN (SELECT contact_id FROM hit WHERE kind = 'prospect') AS is_prospect
FROM ({with_title_score(candidates)})"""


def _union_search_results(*search_queries: str) -> str:
    return f"""
SELECT found.*, has_email, has_mobile_phone, titles, contacts_per_site
FROM ({" UNION ALL ".join(search_queries)}) found
JOIN ({_CONTACT_CHANNELS}) USING (contact_id) JOIN targets USING (target_id)"""


def _lead_fields(phone_expr: str = "p.phone") -> str:
    return f"""w.contact_id, w.company_id, title_score,
       p.job_title, p.email, {phone_expr} AS phone, p.street, {clean_zip("p.zip")} AS zip"""


def _select_leads(
    qualified_candidates: str,
    order: str = TITLE_SCORE_ORDER,
    per_company: str = "1",
    profiles: str = "FROM profiles",
    fields: str = _lead_fields(),
    months: int = 1,
) -> str:
    return f"""
SELECT region_id, branch_id, target_id, pull, pick::INTEGER AS pick, {fields}
FROM (SELECT *, row_number() OVER (PARTITION BY branch_id, target_id ORDER BY contact_id) AS pick
      FROM (SELECT *, row_number() OVER (PARTITION BY branch_id, target_id, company_id
                                         ORDER BY {order}) AS score_rank
            FROM ({qualified_candidates}))
      WHERE score_rank <= {per_company}) w
JOIN ({OPEN_REQUESTS}) USING (branch_id, target_id) JOIN ({profiles}) p USING (contact_id)
WHERE pick <= {months} * quota"""


def _filter_passing_candidates(flagged_candidates: str) -> str:
    return f"FROM ({flagged_candidates}) WHERE {PASSES_SCREENING}"


FLAGGED_CANDIDATES = _with_screening_flags(
    _union_search_results(TERRITORY_CANDIDATES, INTENT_CANDIDATES)
)

PASSING_CANDIDATES = _filter_passing_candidates(FLAGGED_CANDIDATES)

MONTHLY_LEAD_PULL = _select_leads(PASSING_CANDIDATES)

TERRITORY_LEADS = (
    f"SELECT * EXCLUDE (pull) FROM ({MONTHLY_LEAD_PULL}) WHERE pull = 'territory'"
)

INTENT_LEADS = (
    f"SELECT * EXCLUDE (pull) FROM ({MONTHLY_LEAD_PULL}) WHERE pull = 'intent'"
)

MONTHLY_PULL_WITHOUT_MATCHBACK = _select_leads(
    f"FROM ({FLAGGED_CANDIDATES}) WHERE is_titled AND is_reachable AND is_enriched"
)

_LEGACY_CANDIDATES = _union_search_results(
    TERRITORY_CANDIDATES, build_intent_candidates_sql(50)
)

MONTHLY_PULL_LEGACY_RULES = _select_leads(
    _filter_passing_candidates(
        _with_screening_flags(_LEGACY_CANDIDATES, billing="legacy_billing")
    ),
    order="contact_id DESC",
)

CONTACTS_PER_SITE_LEADS = _select_leads(
    PASSING_CANDIDATES,
    per_company="CASE WHEN contacts_per_site > 1 THEN contacts_per_site ELSE 1 END",
    fields=f"{_lead_fields()}, score_rank",
)

CONSENT_SCREENED_LEADS = _select_leads(
    f"""
SELECT s.* FROM ({PASSING_CANDIDATES}) s JOIN profiles USING (contact_id)
WHERE within_eu IS NOT TRUE AND within_california IS NOT TRUE AND within_canada IS NOT TRUE
  AND has_canadian_email IS NOT TRUE
  AND (has_email OR has_mobile_phone AND mobile_phone_do_not_call IS NOT TRUE)""",
    fields=_lead_fields(
        "CASE WHEN direct_phone_do_not_call IS NOT TRUE THEN p.phone END"
    ),
)

RESUMABLE_REGION_PULL = f"""
FROM ({MONTHLY_LEAD_PULL})
JOIN (SELECT region_id,
             if(row_number() OVER (ORDER BY region_id) <= count(*) OVER () // 2, 1, 2) AS run_no
      FROM (SELECT DISTINCT region_id FROM targets WHERE region_id IS NOT NULL))
    USING (region_id)"""

# With unchanged source tables, the second month continues in pick order where the first ended.
NEXT_MONTH_LEADS = f"""
SELECT if(pick > quota, 2, 1) AS month_no,
       leads.* REPLACE (((pick - 1) % quota + 1)::INTEGER AS pick)
FROM ({_select_leads(PASSING_CANDIDATES, months=2)}) leads JOIN ({OPEN_REQUESTS}) USING (branch_id, target_id)"""

_REASSESSED_CANDIDATES = _with_screening_flags(
    _union_search_results(TERRITORY_CANDIDATES, INTENT_CANDIDATES), UPSERT_PROFILES
)

_CHANGED_FIELDS = ", ".join(
    f"if(old.{name} IS DISTINCT FROM new.{name}, '{name}', NULL)"
    for name in ("job_title", "email", "phone", "street", "zip")
)

REFRESH_DELIVERED_LEADS = f"""
WITH old AS MATERIALIZED ({MONTHLY_LEAD_PULL}),
new AS MATERIALIZED ({_select_leads(_filter_passing_candidates(_REASSESSED_CANDIDATES), profiles=UPSERT_PROFILES)})
SELECT region_id, branch_id, target_id, contact_id, change, changed_fields,
       company_id, title_score, job_title, email, phone, street, zip
FROM (SELECT new.*, 'updated' AS change,
             [name FOR name IN [{_CHANGED_FIELDS}] IF name IS NOT NULL] AS changed_fields
      FROM new JOIN old USING (branch_id, target_id, contact_id) WHERE len(changed_fields) > 0
      UNION ALL
      SELECT *, 'added', [] FROM new ANTI JOIN old USING (branch_id, target_id, contact_id)
      UNION ALL
      SELECT *, 'withdrawn', [] FROM old ANTI JOIN new USING (branch_id, target_id, contact_id))"""

_LATEST_CONTACT_RECORDS = f"""
SELECT s.*, titles FROM ({CONTACT_SEARCH_RECORDS}) s JOIN targets USING (target_id)
WHERE contact_id IS NOT NULL AND company_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY branch_id, target_id, contact_id {ORDER_BY_LATEST}) = 1"""

_SAVED_QUALIFIED_CANDIDATES = _filter_passing_candidates(
    _with_screening_flags(_LATEST_CONTACT_RECORDS, LATEST_ENRICHMENTS)
)

LEADS_FROM_SAVED_RESPONSES = f"""
SELECT * EXCLUDE (pull) FROM ({_select_leads(_SAVED_QUALIFIED_CANDIDATES, profiles=LATEST_ENRICHMENTS)})"""

_ACCOUNT_CANDIDATES = f"""
SELECT fits.*, has_email, has_mobile_phone, titles
FROM ({ACCOUNT_CONTACT_MATCHES}) fits
JOIN ({_CONTACT_CHANNELS}) USING (contact_id) JOIN account_list USING (list_row_id)"""

ACCOUNT_LIST_LEADS = f"""
SELECT list_row_id, {_lead_fields()}
FROM ({_filter_passing_candidates(_with_screening_flags(_ACCOUNT_CANDIDATES))}
      QUALIFY row_number() OVER (PARTITION BY list_row_id, company_id
                                 ORDER BY {TITLE_SCORE_ORDER}) = 1) w
JOIN profiles p USING (contact_id)
QUALIFY row_number() OVER (PARTITION BY list_row_id ORDER BY contact_id) = 1"""

# Contacts are eligible from their page on and stay 'waiting' until picked ('delivered' or 'lost').
PAGED_LEAD_PULL = f"""
WITH RECURSIVE pooled AS MATERIALIZED (
    SELECT branch_id, target_id, contact_id, company_id, title_score, page, quota,
           {PASSES_SCREENING} AS is_deliverable
    FROM ({FLAGGED_CANDIDATES})
    JOIN ({SEARCH_PAGES}) USING (branch_id, target_id, contact_id, company_id)
    JOIN ({OPEN_REQUESTS}) USING (branch_id, target_id)
    WHERE is_titled AND is_reachable),
progress AS (
    SELECT *, 1 AS turn, 'waiting' AS fate, NULL::INTEGER AS round_no FROM pooled
    UNION ALL
    SELECT branch_id, target_id, contact_id, company_id, title_score, page, quota, is_deliverable,
           turn + 1, CASE WHEN NOT is_picked THEN fate WHEN is_deliverable THEN 'delivered'
                          ELSE 'lost' END, if(is_picked, turn, round_no)
    FROM (SELECT *, is_winner AND has_arrivals AND row_number() OVER (
                     PARTITION BY branch_id, target_id, is_winner ORDER BY contact_id) <= lacking
                 AS is_picked
          FROM (SELECT *, is_pooled AND row_number() OVER (
                           PARTITION BY branch_id, target_id, company_id, is_pooled
                           ORDER BY {TITLE_SCORE_ORDER}) = 1 AS is_winner,
                       bool_or(is_pooled AND page = turn) OVER (PARTITION BY branch_id, target_id)
                           AS has_arrivals
                FROM (SELECT *, fate = 'waiting' AND page <= turn
                             AND NOT bool_or(fate = 'delivered')
                                 OVER (PARTITION BY branch_id, target_id, company_id) AS is_pooled,
                             quota - count(*) FILTER (fate = 'delivered')
                                 OVER (PARTITION BY branch_id, target_id) AS lacking
                      FROM progress WHERE turn <= 30))))
SELECT branch_id, target_id, contact_id, company_id, title_score, round_no
FROM progress WHERE turn = 31 AND fate = 'delivered'"""
