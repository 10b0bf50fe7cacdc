"""DuckDB SQL batch equivalents of the streaming jobs' final results, over the full tables."""

from leadloom.queries.fragments_sql import (
    DISTINCT_CONTACTS,
    DISTINCT_SIGNALS,
    IS_REACHABLE,
    MEETS_CONTACT_CRITERIA,
    clean_zip,
)
from leadloom.queries.matching_sql import MATCH_TITLES, MATCHBACK_AUDIT
from leadloom.queries.responses_sql import CLASSIFY_RESPONSES, LATEST_ENRICHMENTS
from leadloom.queries.searches_sql import ROUTED_SIGNALS

STREAM_SIGNAL_ROUTING = ROUTED_SIGNALS

STREAM_LATEST_PROFILES = LATEST_ENRICHMENTS

STREAM_DAILY_TOPIC_COUNTS = f"""
SELECT signal_date, topic, count(*) AS n_signals,
       count(*) FILTER (audience_strength IN ('A', 'B') AND signal_score >= 80) AS n_strong,
       count(*) FILTER ((published_at AT TIME ZONE 'UTC')::DATE - signal_date >= 3) AS n_late,
       max(signal_score) AS best_score
FROM ({DISTINCT_SIGNALS}) WHERE signal_date IS NOT NULL AND topic IS NOT NULL GROUP BY ALL"""

STREAM_INTENT_BURSTS = f"""
SELECT company_id, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS n_signals,
       max(signal_score) AS best_score
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY company_id ORDER BY moment) AS burst
      FROM (SELECT *, moment > lag(moment) OVER (PARTITION BY company_id ORDER BY moment)
                               + INTERVAL 72 HOUR AS is_new
            FROM (SELECT *, published_at AT TIME ZONE 'UTC' AS moment FROM ({DISTINCT_SIGNALS}))
            WHERE company_id IS NOT NULL))
GROUP BY company_id, burst"""

STREAM_RESPONSE_HEALTH = f"""
SELECT date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS hour_start, endpoint,
       count(*) AS n_calls, count(*) FILTER (outcome = 'ok') AS n_ok,
       count(*) FILTER (outcome = 'past_last_page') AS n_past_last_page,
       count(*) FILTER (outcome = 'rejected') AS n_rejected,
       count(*) FILTER (status_code = 401) AS n_expired, sum(n_records)::BIGINT AS n_records
FROM saved_responses JOIN ({CLASSIFY_RESPONSES}) USING (response_id, endpoint) GROUP BY ALL"""

STREAM_MATCHBACK = f"""
SELECT contact_id, company_id, {clean_zip("zip")} AS zip,
       if(verdict IN ('service', 'billing'), 'customer', verdict) AS status
FROM profiles JOIN ({MATCHBACK_AUDIT}) USING (contact_id)"""

STREAM_COMPANY_BEST_CONTACT = f"""
SELECT company_id, contact_id, job_title, title_score,
       count(*) OVER (PARTITION BY company_id) AS n_contacts
FROM ({DISTINCT_CONTACTS}) JOIN ({MATCH_TITLES}) USING (contact_id, job_title)
WHERE company_id IS NOT NULL AND {MEETS_CONTACT_CRITERIA} AND {IS_REACHABLE}
QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY title_score DESC, contact_id) = 1"""
