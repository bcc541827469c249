"""Reference SQL (DuckDB dialect) for the final results of :mod:`hirewire.plans.streams`
and :mod:`hirewire.plans.incremental`, which must equal batch results over all rows."""

from __future__ import annotations

from hirewire.plans.cleaning_sql import SILVER_POSTINGS, kept, title_category
from hirewire.plans.market_sql import VALID_CAPTURES
from hirewire.plans.marts_sql import POSTING_TECHNOLOGIES

MERGED_SILVER = SILVER_POSTINGS

MERGED_TECHNOLOGIES = POSTING_TECHNOLOGIES

FIRST_SEEN_POSTINGS = """
WITH keyed AS (SELECT * FROM raw_postings WHERE as3_job_id IS NOT NULL),
firsts AS (SELECT source_platform, as3_job_id, min(file_modification_time) AS first_uploaded FROM keyed GROUP BY ALL)
SELECT k.as3_job_id AS external_job_id, k.source_platform, f.first_uploaded, min(k.source_file) AS first_file
FROM keyed k JOIN firsts f
  ON k.source_platform = f.source_platform AND k.as3_job_id = f.as3_job_id
 AND k.file_modification_time = f.first_uploaded
GROUP BY ALL
"""

ROWS_PER_FILE = """
SELECT source_platform, source_file, count(*) AS rows, count(as3_job_id) AS keyed_rows
FROM raw_postings GROUP BY ALL
UNION ALL
SELECT source_platform, source_file, count(*) AS rows, count(jobId) AS keyed_rows
FROM card_postings GROUP BY ALL
"""

TAGGED_RAW_ROWS = """
WITH r AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM raw_postings),
matches AS (
  SELECT r.rid, t.canonical_term
  FROM r JOIN tech_terms t ON regexp_matches(lower(r.title || ' ' || r.description), t.match_pattern)
),
terms AS (SELECT rid, list_sort(list(DISTINCT canonical_term)) AS terms FROM matches GROUP BY rid)
SELECT r.source_file, r.id, r.as3_job_id, t.terms FROM r JOIN terms t ON r.rid = t.rid
"""

UPLOAD_WINDOW_COUNTS = """
WITH rows AS (
  SELECT source_platform, source_file, file_modification_time FROM raw_postings
  UNION ALL SELECT source_platform, source_file, file_modification_time FROM card_postings
)
SELECT source_platform, time_bucket(INTERVAL 1 HOUR, file_modification_time::TIMESTAMP)::TIMESTAMP AS window_start,
       count(*) AS rows, count(DISTINCT source_file) AS files
FROM rows GROUP BY ALL
"""

# Alerts of the three default searches.
SEARCH_ALERTS = f"""
WITH {VALID_CAPTURES},
relevant AS (SELECT *, {title_category("title")} AS job_category FROM valid WHERE {kept("title")}),
tagged AS (
  SELECT r.*, (SELECT coalesce(list(t.canonical_term), []) FROM tech_terms t
               WHERE regexp_matches(lower(r.title || ' ' || r.description), t.match_pattern)) AS terms
  FROM relevant r
),
matches AS (
  SELECT 'lakehouse' AS search, * FROM tagged
  WHERE job_category = 'data_engineer' AND list_has_all(terms, ['databricks', 'python'])
  UNION ALL SELECT 'modelling' AS search, * FROM tagged WHERE list_contains(terms, 'dbt')
  UNION ALL SELECT 'science' AS search, * FROM tagged WHERE job_category = 'data_scientist'
)
SELECT search, source_platform, external_job_id, _ingested_at AS alerted_at, title, employer FROM matches
QUALIFY row_number() OVER (PARTITION BY search, source_platform, external_job_id ORDER BY _ingested_at) = 1
"""
