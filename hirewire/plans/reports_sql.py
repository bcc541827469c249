"""Reference SQL (DuckDB dialect) for the analysis jobs of :mod:`hirewire.plans.reports`,
with their default parameters."""

from __future__ import annotations

from hirewire.plans.cleaning_sql import danish_score
from hirewire.plans.marts_sql import MART_CTES, SALARY_RANGE

W = f"WITH {MART_CTES}"

EMPLOYER_MONTH_TOTALS = f"""{W}
SELECT employer, sum(posting_count)::BIGINT AS total FROM trends
WHERE posted_month = TIMESTAMP '2026-03-01 00:00:00' GROUP BY employer
"""

RANK_EMPLOYERS_IN_MONTH = f"""{W},
totals AS (SELECT employer, sum(posting_count)::BIGINT AS total FROM trends
           WHERE posted_month = TIMESTAMP '2026-03-01 00:00:00' GROUP BY employer)
SELECT employer, total, CAST(rank() OVER (ORDER BY total DESC) AS INTEGER) AS rank FROM totals
"""

TRENDS_FOR_MONTH = f"{W} SELECT * FROM trends WHERE posted_month = TIMESTAMP '2026-03-01 00:00:00'"

TOP_EMPLOYERS_LAST_MONTH = f"""{W}
SELECT employer, sum(posting_count)::BIGINT AS n FROM trends
WHERE posted_month = TIMESTAMP '2026-03-01 00:00:00'
GROUP BY employer ORDER BY n DESC, employer ASC NULLS LAST LIMIT 10
"""

EMPLOYER_CATEGORY_TOTALS = f"""{W}
SELECT employer, job_category, sum(posting_count)::BIGINT AS postings FROM trends GROUP BY employer, job_category
"""

EMPLOYER_MONTH_GROWTH = f"""{W},
totals AS (SELECT employer, posted_month, sum(posting_count)::BIGINT AS postings FROM trends GROUP BY ALL)
SELECT t.employer, t.posted_month, t.postings, coalesce(p.postings, 0)::BIGINT AS previous,
       (t.postings - coalesce(p.postings, 0))::BIGINT AS change
FROM totals t LEFT JOIN totals p
  ON p.employer IS NOT DISTINCT FROM t.employer AND p.posted_month = t.posted_month - INTERVAL 1 MONTH
"""

CATEGORY_MIX_BY_MONTH = f"""{W},
counts AS (SELECT date_trunc('month', posted_date)::TIMESTAMP AS posted_month, job_category, count(*) AS postings
           FROM silver WHERE posted_date IS NOT NULL GROUP BY ALL)
SELECT *, postings / sum(postings) OVER (PARTITION BY posted_month) AS share FROM counts
"""

LANGUAGE_MIX_BY_MONTH = f"""{W}
SELECT date_trunc('month', posted_date)::TIMESTAMP AS posted_month, language_guess, count(*) AS postings
FROM silver WHERE posted_date IS NOT NULL GROUP BY ALL
"""

SENIORITY_MIX_BY_CATEGORY = f"""{W},
counts AS (SELECT job_category, seniority_raw, count(*) AS postings FROM silver GROUP BY ALL)
SELECT *, postings / sum(postings) OVER (PARTITION BY job_category) AS share FROM counts
"""

ORIGIN_SITE_MIX = f"""{W}
SELECT origin_site, capture_method, count(*) AS postings, count(*) / (SELECT count(*) FROM silver) AS share
FROM silver GROUP BY ALL
"""

SALARY_DISCLOSURE_RATE = f"""{W}
SELECT job_category, count(*) AS postings, count(*) FILTER (WHERE {SALARY_RANGE} IS NOT NULL) AS with_salary,
       count(*) FILTER (WHERE {SALARY_RANGE} IS NOT NULL) / count(*) AS rate
FROM silver GROUP BY job_category
"""

POSTING_AGE_AT_CAPTURE = f"""{W},
aged AS (SELECT origin_site, datediff('day', posted_date, scraped_date) AS age FROM silver
         WHERE posted_date IS NOT NULL AND scraped_date IS NOT NULL)
SELECT origin_site, count(*) AS postings, CAST(min(age) AS INTEGER) AS min_days,
       CAST(quantile_disc(age, 0.5) AS INTEGER) AS median_days, CAST(max(age) AS INTEGER) AS max_days,
       count(*) FILTER (WHERE age < 0) AS negative
FROM aged GROUP BY origin_site
"""

LANGUAGE_SCORE_PROFILE = f"""{W},
scored AS (SELECT {danish_score('description')} AS score FROM silver)
SELECT score, CASE WHEN score >= 10 THEN 'danish' ELSE 'english' END AS language_guess, count(*) AS postings
FROM scored GROUP BY score
"""

UNDATED_POSTINGS_REPORT = f"""{W}
SELECT external_job_id, source_platform, employer, job_category, date_raw
FROM enriched WHERE _kept AND posted_date IS NULL
"""

LATEST_POSTINGS = f"""{W}
SELECT external_job_id, source_platform, title, employer, posted_date, job_category FROM evaluation
ORDER BY posted_date DESC NULLS LAST, external_job_id ASC, source_platform ASC LIMIT 4
"""

POLL_EVALUATION_FEED = f"{W} SELECT * FROM evaluation WHERE scraped_date > DATE '2026-06-30'"

POLL_FEED_BY_UPLOAD_TIME = f"""{W}
SELECT external_job_id, source_platform, title, employer, description, url, location, origin_site,
       capture_method, seniority_raw, job_category, language_guess, posted_date, scraped_date, _ingested_at
FROM silver WHERE _ingested_at >= TIMESTAMPTZ '2026-06-30 00:00:00+00'
"""

TERM_FREQUENCY = f"{W} SELECT canonical_term, count(*) AS postings FROM term_matches GROUP BY canonical_term"

POSTINGS_WITH_ALL_TERMS = f"""{W}
SELECT t.external_job_id, t.source_platform, s.title, s.employer, t.mentioned_technologies
FROM technologies t JOIN silver s USING (source_platform, external_job_id)
WHERE list_contains(t.mentioned_technologies, 'databricks') AND list_contains(t.mentioned_technologies, 'python')
"""

TECHNOLOGY_TRENDS_MONTHLY = f"""{W}
SELECT m.canonical_term, date_trunc('month', s.posted_date)::TIMESTAMP AS posted_month, count(*) AS postings
FROM term_matches m JOIN silver s USING (source_platform, external_job_id)
WHERE s.posted_date IS NOT NULL GROUP BY ALL
"""

TECHNOLOGY_PAIRS = f"""{W}
SELECT a.canonical_term AS term_a, b.canonical_term AS term_b, count(*) AS postings
FROM term_matches a JOIN term_matches b
  ON a.source_platform = b.source_platform AND a.external_job_id = b.external_job_id
 AND a.canonical_term < b.canonical_term
GROUP BY ALL
"""

TECHNOLOGY_SHARE_BY_CATEGORY = f"""{W},
per_category AS (SELECT job_category, count(*) AS category_postings FROM silver GROUP BY job_category),
mentions AS (SELECT s.job_category, m.canonical_term, count(*) AS postings
             FROM term_matches m JOIN silver s USING (source_platform, external_job_id) GROUP BY ALL)
SELECT job_category, canonical_term, postings, category_postings, postings / category_postings AS share
FROM mentions JOIN per_category USING (job_category)
"""

EMPLOYER_TECHNOLOGY_PROFILE = f"""{W}
SELECT s.employer, m.canonical_term, count(*) AS postings
FROM term_matches m JOIN silver s USING (source_platform, external_job_id) GROUP BY ALL
"""

LIST_PENDING_UPLOADS = """
WITH landed AS (
  SELECT DISTINCT source_platform, regexp_extract(source_file, '[^/]*$', 0) AS file_name FROM raw_postings
  UNION
  SELECT DISTINCT source_platform, regexp_extract(source_file, '[^/]*$', 0) AS file_name FROM card_postings
)
SELECT f.source_platform, f.file_name, f.local_path, f.size_bytes
FROM scrape_files f
WHERE f.file_name LIKE '%.json'
  AND NOT EXISTS (SELECT 1 FROM landed l WHERE l.source_platform = f.source_platform AND l.file_name = f.file_name)
"""
