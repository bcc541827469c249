"""Learned classifiers reach their quality bars on the reviewed postings."""

from __future__ import annotations

from pyspark.sql import functions as F

from hirewire.plans import reviews
from hirewire.plans.cleaning import dedup_latest_postings


def test_language_classifier_agrees_with_reviewers(spark, sf001):
    predicted = reviews.train_language_classifier(spark, sf001)
    dedup = dedup_latest_postings(spark, sf001)
    assert predicted.count() == dedup.where(F.col("description").isNotNull()).count()
    labelled = reviews.posting_reviews(spark, sf001).where(F.col("language_label").isNotNull())
    examples = labelled.join(predicted, ["source_platform", "external_job_id"])
    agree = examples.agg(F.avg((F.col("language_label") == F.col("predicted_language")).cast("double"))).first()[0]
    assert agree >= 0.95
    swedish = examples.where(F.col("language_label") == "swedish")
    if swedish.count():
        recall = swedish.agg(F.avg((F.col("predicted_language") == "swedish").cast("double"))).first()[0]
        assert recall >= 0.8
    assert {r[0] for r in predicted.select("predicted_language").distinct().collect()} <= {"english", "danish", "swedish"}


def test_relevance_classifier_beats_the_title_rule(spark, sf001):
    scored = reviews.train_relevance_classifier(spark, sf001)
    assert scored.count() == dedup_latest_postings(spark, sf001).count()
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    labelled = reviews.posting_reviews(spark, sf001).where(F.col("relevant_label").isNotNull())
    examples = labelled.join(scored, ["source_platform", "external_job_id"])
    agree = examples.agg(F.avg((F.col("relevant_label") == F.col("relevant")).cast("double"))).first()[0]
    table = reviews.relevance_rule_agreement(spark, sf001).collect()
    rule = sum(r["reviews"] for r in table if r["rule_kept"] == r["relevant_label"]) / sum(r["reviews"] for r in table)
    assert agree >= 0.90 and agree >= rule
