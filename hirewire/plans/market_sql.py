"""Reference SQL (DuckDB dialect) for the jobs of :mod:`hirewire.plans.market`."""

from __future__ import annotations

from hirewire.operators.market import WATCHED_FIELDS
from hirewire.plans.cleaning_sql import CLEAN, CONFORMED_POSTINGS, MULTI_SOURCE_SILVER, WHITE_SPACE_CLASS, fold_name, snapshot_date
from hirewire.plans.marts_sql import MART_CTES

MONTHLY_MARKET_REPORT = f"""WITH {MART_CTES},
dated AS (SELECT *, date_trunc('month', posted_date) AS m FROM silver WHERE posted_date IS NOT NULL),
emp AS (SELECT m, employer, count(*) AS n FROM dated WHERE employer IS NOT NULL GROUP BY ALL),
tech AS (
  SELECT m, term, count(*) AS n
  FROM dated JOIN (SELECT external_job_id, source_platform, unnest(mentioned_technologies) AS term FROM technologies)
    USING (external_job_id, source_platform)
  GROUP BY ALL
)
SELECT m::TIMESTAMP AS posted_month, count(*) AS postings, count(DISTINCT employer) AS employers,
       (SELECT employer FROM emp WHERE emp.m = dated.m ORDER BY n DESC, employer LIMIT 1) AS top_employer,
       (SELECT term FROM tech WHERE tech.m = dated.m ORDER BY n DESC, term LIMIT 1) AS top_technology,
       count(*) FILTER ((external_job_id, source_platform) IN (SELECT (external_job_id, source_platform) FROM salary))
         AS salary_postings,
       count(*) FILTER (language_guess = 'danish') AS danish_postings
FROM dated GROUP BY m"""

SKILL_GAP_RANKING = f"""WITH {MART_CTES},
gaps AS (
  SELECT list_filter(mentioned_technologies, lambda t: t NOT IN ('databricks', 'python')) AS unknown FROM technologies
)
SELECT term AS canonical_term, count(*) AS postings, count(*) FILTER (n = 1) AS opened
FROM (SELECT unnest(unknown) AS term, len(unknown) AS n FROM gaps) GROUP BY term"""

DISTINCT_JOBS = f"""WITH RECURSIVE silver2 AS MATERIALIZED ({MULTI_SOURCE_SILVER}),
n AS (
  SELECT *, row_number() OVER (ORDER BY source_platform, external_job_id) AS i,
         nullif({fold_name('employer')}, '') AS e, nullif({fold_name('title')}, '') AS t
  FROM silver2
),
edges AS (
  SELECT a.i AS src, b.i AS dst FROM n a JOIN n b
    ON a.e = b.e AND a.t = b.t AND abs(datediff('day', a.scraped_date, b.scraped_date)) <= 30
  UNION SELECT i, i FROM n
),
reach(src, dst) AS (
  SELECT src, dst FROM edges UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
),
job AS (SELECT src AS i, min(dst) AS job FROM reach GROUP BY src),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job ORDER BY (source_platform = 'as3') DESC, _ingested_at DESC,
                               external_job_id DESC, source_platform DESC) AS r
  FROM n JOIN job USING (i)
)
SELECT max(source_platform) FILTER (r = 1) AS source_platform, max(external_job_id) FILTER (r = 1) AS external_job_id,
       max(title) FILTER (r = 1) AS title, max(employer) FILTER (r = 1) AS employer,
       max(job_category) FILTER (r = 1) AS job_category, count(*) AS postings,
       list_sort(list(DISTINCT source_platform)) AS feeds,
       min(scraped_date) AS first_scraped, max(scraped_date) AS last_scraped
FROM ranked GROUP BY job"""

_TEXTS = "title, employer, description, location, seniority_raw, date_raw"

# The capture of each posting that is valid from each upload time on.
VALID_CAPTURES = f"""c AS ({CONFORMED_POSTINGS}),
valid AS (
  SELECT * FROM c WHERE external_job_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY source_platform, external_job_id, _ingested_at
    ORDER BY length(description) DESC NULLS LAST, source_file DESC NULLS LAST, url DESC NULLS LAST,
             record_id DESC NULLS LAST, title DESC NULLS LAST, employer DESC NULLS LAST, description DESC NULLS LAST,
             origin_site_raw DESC NULLS LAST, date_raw DESC NULLS LAST, location DESC NULLS LAST,
             seniority_raw DESC NULLS LAST) = 1
)"""

POSTING_VERSIONS = f"""WITH {VALID_CAPTURES},
changes AS (
  SELECT * FROM valid
  WINDOW w AS (PARTITION BY source_platform, external_job_id ORDER BY _ingested_at)
  QUALIFY lag(_ingested_at) OVER w IS NULL OR row({_TEXTS}) IS DISTINCT FROM lag(row({_TEXTS})) OVER w
)
SELECT source_platform, external_job_id, row_number() OVER w AS version, _ingested_at AS valid_from,
       lead(_ingested_at) OVER w AS valid_to, {_TEXTS}
FROM changes WINDOW w AS (PARTITION BY source_platform, external_job_id ORDER BY _ingested_at)"""

_FIELD_COUNTS = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, date_trunc('month', file_modification_time) AS upload_month,
  '{field}' AS field_name, count(*) AS rows,
  count(*) FILTER ({field} IS NULL OR regexp_replace({field}, '{WHITE_SPACE_CLASS}', '', 'g') = '') AS missing
  FROM {dataset} GROUP BY ALL"""
    for dataset, fields in WATCHED_FIELDS.items()
    for field in fields
)

MISSING_VALUE_DRIFT = f"""WITH counted AS ({_FIELD_COUNTS}),
shared AS (
  SELECT *, missing / rows AS missing_share,
         lag(missing / rows) OVER (PARTITION BY dataset, field_name ORDER BY upload_month) AS previous_share
  FROM counted
)
SELECT *, coalesce(abs(missing_share - previous_share) > 0.05 + 1e-9, false) AS drifted FROM shared"""

SURVIVAL_CURVES = rf"""
WITH {CLEAN}, captured AS (
    SELECT source_platform, as3_job_id AS external_job_id, {snapshot_date('source_file')} AS day FROM raw_postings
), spans AS (
    SELECT source_platform, external_job_id, min(day) AS first, max(day) AS last FROM captured GROUP BY ALL
), newest AS (
    SELECT source_platform, max(day) AS newest FROM captured GROUP BY ALL
), known AS (
    SELECT job_category, last - first AS days, newest - last > 30 AS ended
    FROM silver JOIN spans USING (source_platform, external_job_id) JOIN newest USING (source_platform)
    WHERE last IS NOT NULL
), ages AS (
    SELECT job_category, days, count(*) FILTER (ended) AS ended FROM known GROUP BY ALL
), steps AS (
    SELECT *, (SELECT count(*) FROM known k WHERE k.job_category = a.job_category AND k.days >= a.days) AS at_risk
    FROM ages a WHERE ended > 0
)
SELECT job_category, days::INTEGER AS days, at_risk, ended,
    product(1 - ended / at_risk) OVER (PARTITION BY job_category ORDER BY days) AS online_share
FROM steps
"""
