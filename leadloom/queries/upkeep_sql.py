"""DuckDB SQL equivalents of the store maintenance queries."""

from leadloom.queries.fragments_sql import clean_zip
from leadloom.queries.matching_sql import CONVERTED_PROSPECTS
from leadloom.queries.responses_sql import LATEST_ENRICHMENTS

STORED_PROFILE_CHANGES = f"""
FROM (SELECT e.contact_id, if(p.contact_id IS NULL, 'inserted', 'updated') AS action,
             concat_ws(',', if(p.company_id IS DISTINCT FROM e.company_id, 'company_id', NULL),
                            if(p.job_title IS DISTINCT FROM e.job_title, 'job_title', NULL),
                            if(p.email IS DISTINCT FROM e.email, 'email', NULL),
                            if(p.phone IS DISTINCT FROM e.phone, 'phone', NULL),
                            if(p.street IS DISTINCT FROM e.street, 'street', NULL),
                            if(p.zip IS DISTINCT FROM e.zip, 'zip', NULL)) AS changed_fields,
             p.last_name, e.company_id, e.job_title, e.email, e.phone, e.street, e.zip
      FROM ({LATEST_ENRICHMENTS}) e
      LEFT JOIN (SELECT * REPLACE ({clean_zip("zip")} AS zip) FROM profiles) p
             ON p.contact_id = e.contact_id)
WHERE action = 'inserted' OR changed_fields != ''"""

OPEN_PROSPECTS = f"""
SELECT prospect_id, zip, street
FROM prospects ANTI JOIN ({CONVERTED_PROSPECTS}) USING (prospect_id)"""
