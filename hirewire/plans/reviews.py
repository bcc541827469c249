"""Jobs that use hand reviews: label conflicts, rule agreement, threshold
calibration, the next review sample and the learned classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirewire.operators import learning, reviews
from hirewire.plans.cleaning import dedup_latest_postings, silver_postings
from hirewire.sources.tables import POSTING_REVIEWS, read_table


def posting_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The hand reviews under ``root``."""
    return read_table(spark, root, POSTING_REVIEWS)


def review_label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Postings whose reviewers disagree, to settle labels before tuning or training."""
    return reviews.label_conflicts(posting_reviews(spark, root))


def relevance_rule_agreement(spark: SparkSession, root: str) -> DataFrame:
    """The title keep rule cross-tabulated against reviewers' relevance judgements."""
    return reviews.rule_agreement(dedup_latest_postings(spark, root), posting_reviews(spark, root))


def language_threshold_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the Danish-letter rule at each threshold, with the best one marked."""
    return reviews.threshold_calibration(dedup_latest_postings(spark, root), posting_reviews(spark, root))


def sample_postings_for_review(spark: SparkSession, root: str, per_category: int = 25, seed: int = 17) -> DataFrame:
    """A seeded random sample of unreviewed postings per role category for the next review round."""
    return reviews.review_sample(silver_postings(spark, root), posting_reviews(spark, root), per_category, seed)


def train_language_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Description language learned from reviews, predicted for every deduplicated posting."""
    return learning.train_language_classifier(dedup_latest_postings(spark, root), posting_reviews(spark, root))


def train_relevance_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Relevance learned from reviews, scored for every deduplicated posting."""
    return learning.train_relevance_classifier(dedup_latest_postings(spark, root), posting_reviews(spark, root))
