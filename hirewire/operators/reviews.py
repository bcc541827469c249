"""Operators over hand reviews of postings: label conflicts, agreement of the
title rule with reviewers, calibration of the language threshold and the
sample of postings to review next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirewire.functions import rules
from hirewire.operators.postings import KEY

MAX_THRESHOLD = 40


def label_conflicts(reviews: DataFrame) -> DataFrame:
    """Postings whose reviewers disagree on language, relevance or category.

    A field conflicts when its non-null values in the posting's reviews are
    not all equal; ``fields`` lists the conflicting field names in order.
    """
    per_posting = reviews.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("reviews"),
        (F.count_distinct("category_label") > 1).alias("_category"),
        (F.count_distinct("language_label") > 1).alias("_language"),
        (F.count_distinct("relevant_label") > 1).alias("_relevant"),
    )
    fields = F.array_compact(
        F.array(
            F.when(F.col("_category"), F.lit("category")),
            F.when(F.col("_language"), F.lit("language")),
            F.when(F.col("_relevant"), F.lit("relevant")),
        )
    )
    return (
        per_posting.withColumn("fields", fields)
        .where(F.size("fields") > 0)
        .select("external_job_id", "source_platform", "reviews", "fields")
    )


def rule_agreement(deduped: DataFrame, reviews: DataFrame) -> DataFrame:
    """Cross-tab of the title keep rule against reviewers' relevance labels."""
    examples = reviews.where(F.col("relevant_label").isNotNull()).join(deduped.select(*KEY, "title"), KEY)
    kept = rules.is_relevant("title", rules.job_category("title"))
    return examples.groupBy(kept.alias("rule_kept"), "relevant_label").agg(F.count(F.lit(1)).alias("reviews"))


def language_examples(deduped: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviewed postings with a language label and a description (a posting
    reviewed twice is two examples)."""
    return (
        reviews.where(F.col("language_label").isNotNull())
        .select(*KEY, "language_label")
        .join(deduped.where(F.col("description").isNotNull()).select(*KEY, "description"), KEY)
    )


def threshold_calibration(deduped: DataFrame, reviews: DataFrame, max_threshold: int = MAX_THRESHOLD) -> DataFrame:
    """Errors of the Danish-letter rule at each threshold 1..``max_threshold``.

    Examples are first reduced to counts per (capped score, is-Danish label),
    a table of at most ``2 * (max_threshold + 1)`` rows; each threshold then
    sums the counts on the wrong side of it.  ``best`` marks the smallest
    threshold with the fewest errors.
    """
    spark = deduped.sparkSession
    scored = language_examples(deduped, reviews).select(
        F.least(rules.danish_score("description"), F.lit(max_threshold + 1)).alias("score"),
        (F.col("language_label") == "danish").alias("danish"),
    )
    counts = scored.groupBy("score", "danish").agg(F.count(F.lit(1)).alias("n"))
    spread = counts.select("score", "danish", "n", F.explode(F.sequence(F.lit(1), F.lit(max_threshold))).alias("threshold"))
    per_threshold = spread.groupBy("threshold").agg(
        F.sum(F.when((F.col("score") >= F.col("threshold")) & ~F.col("danish"), F.col("n")).otherwise(0)).alias("fd"),
        F.sum(F.when((F.col("score") < F.col("threshold")) & F.col("danish"), F.col("n")).otherwise(0)).alias("md"),
    )
    thresholds = spark.range(1, max_threshold + 1).select(F.col("id").cast("int").alias("threshold"))
    table = thresholds.join(per_threshold, "threshold", "left").select(
        "threshold",
        F.coalesce("fd", F.lit(0)).cast("long").alias("false_danish"),
        F.coalesce("md", F.lit(0)).cast("long").alias("missed_danish"),
    )
    table = table.withColumn("errors", F.col("false_danish") + F.col("missed_danish"))
    best = F.row_number().over(Window.orderBy("errors", "threshold")) == 1
    return table.withColumn("best", best).select("threshold", "errors", "false_danish", "missed_danish", "best")


def review_sample(silver: DataFrame, reviews: DataFrame, per_category: int = 25, seed: int = 17) -> DataFrame:
    """Up to ``per_category`` unreviewed cleaned postings per role category,
    each equally likely to be drawn.

    Postings are ordered by a seeded hash of their key, a random permutation
    that depends only on the seed and the key (not on partitioning), and the
    first ``per_category`` per category are taken.  Spark applies the
    per-category limit inside every input task before the shuffle, so a large
    category never reaches one task whole.
    """
    eligible = silver.join(reviews.select(*KEY).dropDuplicates(), KEY, "left_anti")
    draw = F.xxhash64(F.lit(seed), F.col("source_platform"), F.col("external_job_id"))
    w = Window.partitionBy("job_category").orderBy(draw, "source_platform", "external_job_id")
    return (
        eligible.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= per_category)
        .select("external_job_id", "source_platform", "job_category", "title")
    )
