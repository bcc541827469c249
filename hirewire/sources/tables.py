"""Access to the landed tables, one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_POSTINGS = "raw_postings"
CARD_POSTINGS = "card_postings"
TECH_TERMS = "tech_terms"
SCRAPE_FILES = "scrape_files"
POSTING_REVIEWS = "posting_reviews"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a table lazily; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))
