"""Reference SQL (DuckDB dialect) for :mod:`hirewire.plans.quality`."""

from __future__ import annotations

from hirewire.plans.marts_sql import MART_CTES

QUALITY_REPORT = f"""WITH {MART_CTES}
SELECT 'silver' AS dataset, 'not_null' AS check_name, 'external_job_id' AS column_name,
       (SELECT count(*) FROM silver WHERE external_job_id IS NULL) AS failing
UNION ALL SELECT 'silver', 'accepted_values', 'job_category',
       (SELECT count(*) FROM silver WHERE job_category IS NOT NULL AND job_category NOT IN
        ('data_engineer', 'ai_engineer', 'data_scientist', 'business_intelligence', 'data_analyst', 'other'))
UNION ALL SELECT 'silver', 'accepted_values', 'language_guess',
       (SELECT count(*) FROM silver WHERE language_guess IS NOT NULL AND language_guess NOT IN ('danish', 'english'))
UNION ALL SELECT 'evaluation', 'not_null', 'external_job_id', (SELECT count(*) FROM evaluation WHERE external_job_id IS NULL)
UNION ALL SELECT 'evaluation', 'not_null', 'job_category', (SELECT count(*) FROM evaluation WHERE job_category IS NULL)
UNION ALL SELECT 'evaluation', 'not_null', 'language_guess', (SELECT count(*) FROM evaluation WHERE language_guess IS NULL)
UNION ALL SELECT 'evaluation', 'unique', 'external_job_id',
       (SELECT count(*) FROM (SELECT source_platform, external_job_id FROM evaluation
        WHERE source_platform IS NOT NULL AND external_job_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1))
UNION ALL SELECT 'salary', 'not_null', 'salary_range_raw', (SELECT count(*) FROM salary WHERE salary_range_raw IS NULL)
UNION ALL SELECT 'technologies', 'not_null', 'external_job_id',
       (SELECT count(*) FROM technologies WHERE external_job_id IS NULL)
UNION ALL SELECT 'technologies', 'not_null', 'mentioned_technologies',
       (SELECT count(*) FROM technologies WHERE mentioned_technologies IS NULL)
UNION ALL SELECT 'technologies', 'unique', 'external_job_id',
       (SELECT count(*) FROM (SELECT source_platform, external_job_id FROM technologies
        WHERE source_platform IS NOT NULL AND external_job_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1))
UNION ALL SELECT 'trends', 'not_null', 'employer', (SELECT count(*) FROM trends WHERE employer IS NULL)
UNION ALL SELECT 'trends', 'not_null', 'posted_month', (SELECT count(*) FROM trends WHERE posted_month IS NULL)
UNION ALL SELECT 'trends', 'not_null', 'posting_count', (SELECT count(*) FROM trends WHERE posting_count IS NULL)
UNION ALL SELECT 'dictionary', 'not_null', 'canonical_term', (SELECT count(*) FROM tech_terms WHERE canonical_term IS NULL)
UNION ALL SELECT 'dictionary', 'not_null', 'match_pattern', (SELECT count(*) FROM tech_terms WHERE match_pattern IS NULL)
UNION ALL SELECT 'dictionary', 'unique', 'canonical_term',
       (SELECT count(*) FROM (SELECT canonical_term FROM tech_terms WHERE canonical_term IS NOT NULL
        GROUP BY ALL HAVING count(*) > 1))
"""
