"""Data-quality jobs: the declared checks and the freshness report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirewire.operators import marts, quality
from hirewire.plans.cleaning import silver_postings
from hirewire.plans.marts import tech_terms
from hirewire.session import ensure_checkpoint_dir


def run_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """The seventeen declared checks on the cleaned table, the marts and the dictionary.

    The cleaned table is checkpointed once to the shared checkpoint folder so
    the five datasets built from it do not each recompute the dedup, and the
    two regex-heavy marts are checkpointed too, since their not-null and
    uniqueness checks read them twice.
    """
    ensure_checkpoint_dir(spark)
    silver = silver_postings(spark, root).checkpoint()
    terms = tech_terms(spark, root)
    datasets = {
        "silver": silver,
        "evaluation": marts.evaluation_feed(silver),
        "salary": marts.postings_with_salary(silver).checkpoint(),
        "technologies": marts.posting_technologies(silver, terms).checkpoint(),
        "trends": marts.posting_trends(silver),
        "dictionary": terms,
    }
    return quality.run_checks(datasets)
