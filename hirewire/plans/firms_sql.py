"""Reference SQL (DuckDB dialect) for the repost clusters of :mod:`hirewire.plans.firms`.

Stated the slow, obvious way: link every pair of nodes of one group that
are at most 30 days apart and propagate the least id to a fixed point.
"""

from __future__ import annotations

from hirewire.plans.cleaning_sql import CLEAN, fold_name, posted_date

REPOST_CLUSTERS = f"""WITH RECURSIVE {CLEAN},
nodes AS (
  SELECT external_job_id, source_platform, {fold_name('employer')} AS emp, {fold_name('title')} AS ttl,
         {posted_date('date_raw')} AS pd
  FROM dedup
),
n AS (SELECT * FROM nodes WHERE emp IS NOT NULL AND ttl IS NOT NULL AND pd IS NOT NULL),
edges AS (
  SELECT a.source_platform, a.external_job_id AS src, b.external_job_id AS dst
  FROM n a JOIN n b ON a.source_platform = b.source_platform AND a.emp = b.emp AND a.ttl = b.ttl
   AND abs(datediff('day', a.pd, b.pd)) <= 30
),
reach(source_platform, src, dst) AS (
  SELECT source_platform, src, dst FROM edges
  UNION
  SELECT r.source_platform, r.src, e.dst FROM reach r JOIN edges e
    ON r.source_platform = e.source_platform AND r.dst = e.src
),
comp AS (SELECT source_platform, src, min(dst) AS cluster_id, count(DISTINCT dst) AS cluster_size FROM reach GROUP BY ALL)
SELECT src AS external_job_id, source_platform, cluster_id, cluster_size FROM comp WHERE cluster_size >= 2
"""
