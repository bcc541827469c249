"""Job-posting analytics on Apache Spark.

Raw job-posting snapshots are cleaned into one row per posting (newest
capture, enriched and filtered to data roles), then summarised into marts:
an evaluation feed, pay ranges, technology tags and monthly hiring trends,
with data-quality checks, incremental merges and stream jobs around them.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
