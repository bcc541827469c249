"""Reference SQL (DuckDB dialect) for the raw-layer and cleaning jobs.

Each constant states, over the landed tables registered as views under their
own names, what the job of the same name in :mod:`hirewire.plans.cleaning`
returns.  The tests run both and compare.  Patterns are the same constants
the Spark rules use.
"""

from __future__ import annotations

from hirewire.functions import rules

TITLE_CATEGORY_CASE = (
    "CASE "
    + " ".join(
        f"WHEN regexp_matches(lower({{t}}), '{pattern}') THEN '{label}'" for label, pattern in rules.TITLE_RULES
    )
    + " ELSE 'other' END"
)


def title_category(col: str) -> str:
    return TITLE_CATEGORY_CASE.replace("{t}", col)


def kept(col: str) -> str:
    cat = title_category(col)
    return (
        f"({col} IS NOT NULL AND coalesce(({cat}) <> 'other' OR (regexp_matches(lower({col}), "
        f"'{rules.DATA_WORD_PATTERN}') AND NOT regexp_matches(lower({col}), '{rules.MANAGER_PATTERN}')), false))"
    )


def posted_date(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, '{rules.POSTED_DATE_SHAPE}') "
        f"THEN try_strptime({col}, '%d %B %Y')::DATE END"
    )


def snapshot_date(col: str) -> str:
    return f"try_strptime(nullif(regexp_extract({col}, '{rules.SNAPSHOT_DATE_PATTERN}', 1), ''), '%Y-%m-%d')::DATE"


def origin_site(col: str) -> str:
    return (
        f"lower(regexp_replace(regexp_replace({col}, '{rules.ORIGIN_BRACKETS_PATTERN}', '', 'g'), "
        f"'{rules.ORIGIN_WWW_PATTERN}', ''))"
    )


def capture_method(col: str) -> str:
    return f"nullif(regexp_extract({col}, '{rules.CAPTURE_METHOD_PATTERN}', 1), '')"


def danish_score(col: str) -> str:
    return f"CAST(length({col}) - length(regexp_replace({col}, '{rules.DANISH_LETTERS_PATTERN}', '', 'g')) AS INTEGER)"


# White space as Java's Unicode \s sees it (no-break spaces included).
WHITE_SPACE_CLASS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def fold_name(col: str) -> str:
    return f"trim(regexp_replace(lower({col}), '{WHITE_SPACE_CLASS}', ' ', 'g'), ' ')"


CONFORMED_POSTINGS = """
  SELECT as3_job_id AS external_job_id, source_platform, title, company AS employer, description, url,
         location, level AS seniority_raw, source AS origin_site_raw, date AS date_raw, source_file,
         file_modification_time AS _ingested_at, id AS record_id
  FROM raw_postings
"""

CONFORMED_CARDS = """
  SELECT jobId AS external_job_id, source_platform, string_split(cardText, chr(10))[1] AS title,
         string_split(cardText, chr(10))[2] AS employer, description, NULL::VARCHAR AS url,
         string_split(cardText, chr(10))[3] AS location, NULL::VARCHAR AS seniority_raw,
         NULL::VARCHAR AS origin_site_raw, NULL::VARCHAR AS date_raw, source_file,
         file_modification_time AS _ingested_at, NULL::VARCHAR AS record_id
  FROM card_postings
"""


def clean_ctes(conformed: str = CONFORMED_POSTINGS) -> str:
    """CTEs ``dedup``, ``enriched`` and ``silver`` over a conformed capture query."""
    return f"""
conformed AS ({conformed}),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY source_platform, external_job_id
    ORDER BY _ingested_at DESC NULLS LAST, length(description) DESC NULLS LAST, source_file DESC NULLS LAST,
             url DESC NULLS LAST, record_id DESC NULLS LAST, title DESC NULLS LAST, employer DESC NULLS LAST,
             description DESC NULLS LAST, origin_site_raw DESC NULLS LAST, date_raw DESC NULLS LAST,
             location DESC NULLS LAST, seniority_raw DESC NULLS LAST) AS rn
  FROM conformed WHERE external_job_id IS NOT NULL
),
dedup AS (
  SELECT external_job_id, source_platform, title, employer, description, url, location, seniority_raw,
         origin_site_raw, date_raw, source_file, _ingested_at
  FROM ranked WHERE rn = 1
),
enriched AS (
  SELECT *,
    {posted_date('date_raw')} AS posted_date,
    {snapshot_date('source_file')} AS scraped_date,
    {title_category('title')} AS job_category,
    {origin_site('origin_site_raw')} AS origin_site,
    {capture_method('origin_site_raw')} AS capture_method,
    CASE WHEN {danish_score('description')} >= {rules.DANISH_THRESHOLD} THEN 'danish' ELSE 'english' END
      AS language_guess,
    {kept('title')} AS _kept
  FROM dedup
),
silver AS (
  SELECT external_job_id, source_platform, title, employer, description, url, location, seniority_raw,
         origin_site_raw, posted_date, scraped_date, source_file, _ingested_at, job_category, origin_site,
         capture_method, language_guess
  FROM enriched WHERE _kept
)"""


CLEAN = clean_ctes()

DEDUP_LATEST_POSTINGS = f"WITH {CLEAN} SELECT * FROM dedup"

SILVER_POSTINGS = f"WITH {CLEAN} SELECT * FROM silver"

MULTI_SOURCE_SILVER = (
    f"WITH {clean_ctes(CONFORMED_POSTINGS + ' UNION ALL ' + CONFORMED_CARDS)} SELECT * FROM silver"
)

POSTED_DATE_PARSE_AUDIT = f"""
SELECT date AS date_text, {posted_date('date')} AS posted_date, count(*) AS rows
FROM raw_postings GROUP BY date
"""

SNAPSHOT_DATE_AUDIT = f"""
SELECT source_file, {snapshot_date('source_file')} AS scraped_date,
       max(file_modification_time) AS file_modification_time, count(*) AS rows
FROM raw_postings GROUP BY source_file
"""

TITLE_CLASSIFICATION_AUDIT = f"""
SELECT title, {title_category('title')} AS job_category, {kept('title')} AS kept, count(*) AS rows
FROM raw_postings GROUP BY title
"""

ORIGIN_SITE_AUDIT = f"""
SELECT source AS origin_site_raw, {origin_site('source')} AS origin_site,
       {capture_method('source')} AS capture_method, count(*) AS rows
FROM raw_postings GROUP BY source
"""

KEYLESS_ROWS = "SELECT * FROM raw_postings WHERE as3_job_id IS NULL"

DUPLICATE_RECORDS = """
SELECT source_file, id, as3_job_id, count(*) AS copies
FROM raw_postings
GROUP BY id, title, company, description, url, source, date, location, level, as3_job_id,
         source_platform, source_file, file_modification_time
HAVING count(*) >= 2
"""

EMPLOYER_NAME_VARIANTS = f"""
WITH spellings AS (
  SELECT company, count(*) AS rows, {fold_name('company')} AS employer_key
  FROM raw_postings WHERE company IS NOT NULL GROUP BY company
)
SELECT employer_key, count(*) AS variants, list_sort(list(company)) AS spellings, sum(rows)::BIGINT AS rows
FROM spellings GROUP BY employer_key HAVING count(*) >= 2
"""

CAPTURE_HISTORY = f"""
SELECT as3_job_id AS external_job_id, source_platform, count(*) AS captures,
       count(DISTINCT source_file) AS files,
       min({snapshot_date('source_file')}) AS first_scraped, max({snapshot_date('source_file')}) AS last_scraped,
       min(file_modification_time) AS first_uploaded, max(file_modification_time) AS last_uploaded,
       count(DISTINCT title) AS titles
FROM raw_postings WHERE as3_job_id IS NOT NULL
GROUP BY source_platform, as3_job_id
"""

SNAPSHOT_FILE_PROFILE = f"""
WITH files AS (
  SELECT source_file, max(file_modification_time) AS file_modification_time, count(*) AS rows,
         count(*) FILTER (WHERE as3_job_id IS NULL) AS keyless_rows
  FROM raw_postings GROUP BY source_file
),
file_keys AS (
  SELECT DISTINCT source_platform, as3_job_id, source_file, file_modification_time
  FROM raw_postings WHERE as3_job_id IS NOT NULL
),
firsts AS (
  SELECT source_platform, as3_job_id, min(file_modification_time) AS first_upload
  FROM file_keys GROUP BY source_platform, as3_job_id
),
per_file AS (
  SELECT k.source_file, count(*) AS distinct_keys,
         count(*) FILTER (WHERE k.file_modification_time = f.first_upload) AS new_keys
  FROM file_keys k JOIN firsts f USING (source_platform, as3_job_id)
  GROUP BY k.source_file
)
SELECT files.source_file, {snapshot_date('files.source_file')} AS scraped_date, file_modification_time, rows,
       keyless_rows, coalesce(distinct_keys, 0) AS distinct_keys, coalesce(new_keys, 0) AS new_keys
FROM files LEFT JOIN per_file USING (source_file)
"""

NEW_POSTINGS_PER_SNAPSHOT = f"""
WITH dated AS (
  SELECT DISTINCT source_platform, as3_job_id, {snapshot_date('source_file')} AS scraped_date
  FROM raw_postings WHERE as3_job_id IS NOT NULL
),
kept AS (SELECT * FROM dated WHERE scraped_date IS NOT NULL),
firsts AS (SELECT source_platform, as3_job_id, min(scraped_date) AS first_date FROM kept GROUP BY ALL)
SELECT k.source_platform, k.scraped_date, count(*) AS captured,
       count(*) FILTER (WHERE k.scraped_date = f.first_date) AS new
FROM kept k JOIN firsts f USING (source_platform, as3_job_id)
GROUP BY k.source_platform, k.scraped_date
"""

LATE_UPLOAD_REPORT = f"""
WITH files AS (
  SELECT source_file, source_platform, {snapshot_date('source_file')} AS scraped_date,
         max(file_modification_time) AS file_modification_time
  FROM raw_postings GROUP BY source_file, source_platform
),
dated AS (SELECT * FROM files WHERE scraped_date IS NOT NULL)
SELECT a.source_file, a.source_platform, a.scraped_date, a.file_modification_time, count(*) AS overtaken
FROM dated a JOIN dated b
  ON a.source_platform = b.source_platform AND b.scraped_date > a.scraped_date
 AND b.file_modification_time < a.file_modification_time
GROUP BY ALL
"""

LAYER_COUNTS = f"""
WITH {CLEAN}
SELECT (SELECT count(*) FROM raw_postings) AS raw_rows,
       (SELECT count(DISTINCT source_file) FROM raw_postings) AS raw_files,
       (SELECT count(DISTINCT title) FROM raw_postings) AS distinct_titles,
       (SELECT count(*) FROM raw_postings WHERE as3_job_id IS NULL) AS keyless_rows,
       (SELECT count(*) FROM (SELECT DISTINCT source_platform, as3_job_id FROM raw_postings
                              WHERE as3_job_id IS NOT NULL AND source_platform IS NOT NULL)) AS distinct_postings,
       (SELECT count(*) FROM silver) AS silver_rows
"""

TITLE_CHANGES_ON_RECAPTURE = f"""
WITH {CLEAN},
titles AS (
  SELECT source_platform, as3_job_id AS external_job_id, count(DISTINCT title) AS titles,
         bool_or({kept('title')}) AS any_title_kept
  FROM (SELECT DISTINCT source_platform, as3_job_id, title FROM raw_postings
        WHERE as3_job_id IS NOT NULL AND title IS NOT NULL)
  GROUP BY ALL HAVING count(DISTINCT title) >= 2
)
SELECT t.external_job_id, t.source_platform, t.titles, e.title AS latest_title, e._kept AS latest_kept,
       t.any_title_kept
FROM titles t JOIN enriched e USING (source_platform, external_job_id)
"""
