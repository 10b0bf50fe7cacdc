"""DuckDB SQL equivalents of the saved response queries."""

from leadloom.queries.fragments_sql import IS_REACHABLE, clean_zip
from leadloom.queries.matching_sql import with_title_score

ORDER_BY_LATEST = "ORDER BY fetched_at DESC, response_id DESC, position DESC"

_PARSED_RESPONSES = """
SELECT *, CASE WHEN status_code = 200 AND json_type(listed) = 'ARRAY'
               THEN json_extract(listed, '$[*]') END AS records
FROM (SELECT *, CASE WHEN endpoint != 'enrich' THEN document -> '$.data'
                     WHEN (document ->> '$.data.result') = '[]' THEN document -> '$.data.result'
                     ELSE document -> '$.data.result[0].data' END AS listed
      FROM (SELECT *, try_cast(body AS JSON) AS document FROM saved_responses))"""

CLASSIFY_RESPONSES = f"""
SELECT response_id, endpoint,
       CASE WHEN records IS NOT NULL THEN 'ok'
            WHEN status_code = 400 AND (document -> '$.success')::VARCHAR = 'false'
                 AND (document -> '$.statusCode')::VARCHAR = '400' THEN 'past_last_page'
            ELSE 'rejected' END AS outcome,
       coalesce(len(records), 0)::INTEGER AS n_records
FROM ({_PARSED_RESPONSES})"""


def _explode_records(endpoint: str) -> str:
    return f"""
SELECT *, unnest(records) AS record, generate_subscripts(records, 1)::INTEGER AS position
FROM ({_PARSED_RESPONSES}) WHERE endpoint = '{endpoint}'"""


def _extract_integer(path: str, sql_type: str = "BIGINT") -> str:
    return f"try_cast(regexp_extract((record -> '$.{path}')::VARCHAR, '^-?[0-9]+$') AS {sql_type})"


def _extract_boolean(path: str) -> str:
    return f"CASE (record -> '$.{path}')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END"


CONTACT_SEARCH_RECORDS = f"""
SELECT response_id, position, fetched_at, branch_id, target_id, page,
       {_extract_integer("id")} AS contact_id, {_extract_integer("company.id")} AS company_id,
       record ->> '$.jobTitle' AS job_title,
       {_extract_boolean("hasEmail")} AS has_email,
       {_extract_boolean("hasMobilePhone")} AS has_mobile_phone
FROM ({_explode_records("contact_search")})"""

FLATTEN_CONTACT_RESPONSES = (
    f"SELECT * EXCLUDE (fetched_at) FROM ({CONTACT_SEARCH_RECORDS})"
)

FLATTEN_INTENT_RESPONSES = f"""
SELECT response_id, position, branch_id, target_id, {_extract_integer("company.id")} AS company_id,
       record ->> '$.topic' AS topic, {_extract_integer("signalScore", "INTEGER")} AS signal_score,
       record ->> '$.audienceStrength' AS audience_strength,
       try_cast(regexp_extract(record ->> '$.signalDate', '^....-..-..$') AS DATE) AS signal_date
FROM ({_explode_records("intent_search")})"""

FLATTEN_ENRICH_RESPONSES = f"""
SELECT response_id, position, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
       {_extract_integer("id")} AS contact_id,
       coalesce({_extract_integer("company.id")}, {_extract_integer("companyId")}) AS company_id,
       record ->> '$.firstName' AS first_name, record ->> '$.lastName' AS last_name,
       record ->> '$.jobTitle' AS job_title, record ->> '$.email' AS email,
       record ->> '$.phone' AS phone, record ->> '$.street' AS street,
       {clean_zip("record ->> '$.zipCode'")} AS zip,
       {_extract_boolean("directPhoneDoNotCall")} AS direct_phone_do_not_call
FROM ({_explode_records("enrich")})"""

FIRST_COMPANY_HITS = f"""
SELECT response_id, len(records)::INTEGER AS n_hits, {_extract_integer("id")} AS company_id,
       record ->> '$.name' AS company_name
FROM (SELECT *, records[1] AS record FROM ({_PARSED_RESPONSES}))
WHERE endpoint = 'company_search' AND records IS NOT NULL"""

LATEST_ENRICHMENTS = f"""
SELECT contact_id, response_id, fetched_at, company_id, job_title, email, phone, street, zip,
       count(*) OVER (PARTITION BY contact_id) AS n_versions
FROM ({FLATTEN_ENRICH_RESPONSES}) WHERE contact_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY contact_id {ORDER_BY_LATEST}) = 1"""

UPSERT_PROFILES = f"""
WITH updates AS ({LATEST_ENRICHMENTS})
SELECT contact_id, company_id, job_title, email, phone, street, zip,
       if(contact_id IN (SELECT contact_id FROM profiles), 'updated', 'inserted') AS action
FROM updates
UNION ALL
SELECT contact_id, company_id, job_title, email, phone, street, {clean_zip("zip")}, 'kept'
FROM profiles ANTI JOIN updates USING (contact_id)"""

ENRICHMENT_BACKLOG = f"""
SELECT contact_id, count(DISTINCT response_id) AS n_responses,
       min(fetched_at) AT TIME ZONE 'UTC' AS first_seen_at
FROM ({with_title_score(f"FROM ({CONTACT_SEARCH_RECORDS}) JOIN targets USING (target_id)")})
ANTI JOIN ({FLATTEN_ENRICH_RESPONSES}) USING (contact_id)
WHERE contact_id IS NOT NULL AND {IS_REACHABLE} AND coalesce(title_score >= 75, true)
GROUP BY contact_id"""
