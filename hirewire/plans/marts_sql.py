"""Reference SQL (DuckDB dialect) for the mart jobs of :mod:`hirewire.plans.marts`."""

from __future__ import annotations

from hirewire.functions import rules
from hirewire.plans.cleaning_sql import CLEAN


def salary_match(col: str, pattern: str) -> str:
    return f"nullif(regexp_extract({col}, '{pattern}', 0), '')"


SALARY_RANGE = "coalesce(" + ", ".join(salary_match("description", p) for _, p in rules.SALARY_PATTERNS) + ")"

MART_CTES = f"""{CLEAN},
evaluation AS (
  SELECT external_job_id, source_platform, title, employer, description, url, location, origin_site,
         capture_method, seniority_raw, job_category, language_guess, posted_date, scraped_date
  FROM silver
),
salary AS (
  SELECT * FROM (SELECT *, {SALARY_RANGE} AS salary_range_raw FROM silver) WHERE salary_range_raw IS NOT NULL
),
term_matches AS (
  SELECT DISTINCT s.external_job_id, s.source_platform, s.scraped_date, t.canonical_term
  FROM silver s JOIN tech_terms t
    ON regexp_matches(lower(s.title || ' ' || s.description), t.match_pattern)
),
technologies AS (
  SELECT external_job_id, source_platform, scraped_date, list_sort(list(canonical_term)) AS mentioned_technologies,
         CAST(count(*) AS INTEGER) AS technology_mention_count
  FROM term_matches GROUP BY external_job_id, source_platform, scraped_date
),
trends AS (
  SELECT employer, date_trunc('month', posted_date)::TIMESTAMP AS posted_month, job_category,
         count(*) AS posting_count
  FROM silver WHERE posted_date IS NOT NULL
  GROUP BY employer, date_trunc('month', posted_date), job_category
)"""

EVALUATION_FEED = f"WITH {MART_CTES} SELECT * FROM evaluation"

SALARY_POSTINGS = f"WITH {MART_CTES} SELECT * FROM salary"

POSTING_TECHNOLOGIES = f"WITH {MART_CTES} SELECT * FROM technologies"

POSTING_TRENDS = f"WITH {MART_CTES} SELECT * FROM trends"

POSTING_TERMS = f"WITH {MART_CTES} SELECT * FROM term_matches"

SALARY_PATTERN_HITS = f"""
WITH {CLEAN},
hits AS (
  SELECT source_platform, external_job_id,
         {salary_match('description', rules.SALARY_LEADING)} AS "leading",
         {salary_match('description', rules.SALARY_TRAILING)} AS "trailing",
         {salary_match('description', rules.SALARY_PER_NUMBER)} AS "per_number"
  FROM silver WHERE description IS NOT NULL
)
SELECT *, coalesce("leading", "trailing", "per_number") AS salary_range_raw FROM hits
WHERE coalesce("leading", "trailing", "per_number") IS NOT NULL
"""
