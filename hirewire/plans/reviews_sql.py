"""Reference SQL (DuckDB dialect) for the deterministic jobs of :mod:`hirewire.plans.reviews`."""

from __future__ import annotations

from hirewire.plans.cleaning_sql import CLEAN, danish_score, kept

REVIEW_LABEL_CONFLICTS = """
WITH g AS (
  SELECT external_job_id, source_platform, count(*) AS reviews,
         count(DISTINCT category_label) > 1 AS c, count(DISTINCT language_label) > 1 AS l,
         count(DISTINCT relevant_label) > 1 AS r
  FROM posting_reviews GROUP BY ALL
)
SELECT external_job_id, source_platform, reviews,
       list_filter([CASE WHEN c THEN 'category' END, CASE WHEN l THEN 'language' END,
                    CASE WHEN r THEN 'relevant' END], lambda x: x IS NOT NULL) AS fields
FROM g WHERE c OR l OR r
"""

RELEVANCE_RULE_AGREEMENT = f"""WITH {CLEAN}
SELECT {kept('d.title')} AS rule_kept, v.relevant_label, count(*) AS reviews
FROM posting_reviews v JOIN dedup d USING (source_platform, external_job_id)
WHERE v.relevant_label IS NOT NULL GROUP BY ALL
"""

LANGUAGE_THRESHOLD_CALIBRATION = f"""WITH {CLEAN},
examples AS (
  SELECT {danish_score('d.description')} AS score, v.language_label = 'danish' AS danish
  FROM posting_reviews v JOIN dedup d USING (source_platform, external_job_id)
  WHERE v.language_label IS NOT NULL AND d.description IS NOT NULL
),
t AS (SELECT range::INTEGER AS threshold FROM range(1, 41)),
errs AS (
  SELECT threshold,
         (SELECT count(*) FROM examples WHERE score >= threshold AND NOT danish) AS false_danish,
         (SELECT count(*) FROM examples WHERE score < threshold AND danish) AS missed_danish
  FROM t
)
SELECT threshold, false_danish + missed_danish AS errors, false_danish, missed_danish,
       row_number() OVER (ORDER BY false_danish + missed_danish, threshold) = 1 AS best
FROM errs
"""
