"""Classifiers learned from hand reviews with Spark MLlib.

Both models are ordinary MLlib pipelines: tokens are split on anything that
is not a letter (so ``æøåäö`` stay inside words and no-break spaces split
them), hashed into a sparse term-frequency vector, and fed to a distributed
learner.  Training and scoring run on executors; nothing is collected.
Training examples are persisted for the duration of a fit, because the
iterative learners pass over them many times.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewire.functions import rules
from hirewire.operators.postings import KEY
from hirewire.operators.reviews import language_examples
from hirewire.session import ensure_checkpoint_dir

LANGUAGES = ["danish", "english", "swedish"]
WORD_SPLIT = r"[^\p{L}]+"


def _words(input_col: str, output_col: str) -> RegexTokenizer:
    return RegexTokenizer(inputCol=input_col, outputCol=output_col, pattern=WORD_SPLIT, toLowercase=True, minTokenLength=1)


def fit_language_model(examples: DataFrame, features: int = 1 << 18) -> tuple[PipelineModel, list[str]]:
    """Multinomial naive Bayes over description words.

    Returns the model and its label order (labels are indexed alphabetically).
    """
    indexer = StringIndexer(inputCol="language_label", outputCol="label", stringOrderType="alphabetAsc").fit(examples)
    pipeline = Pipeline(
        stages=[
            _words("description", "_words"),
            HashingTF(inputCol="_words", outputCol="features", numFeatures=features),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.1, modelType="multinomial"),
        ]
    )
    return pipeline.fit(indexer.transform(examples)), list(indexer.labels)


def predict_language(model: PipelineModel, labels: list[str], postings: DataFrame) -> DataFrame:
    """Predicted language for every posting with a description."""
    scored = model.transform(postings.where(F.col("description").isNotNull()))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_language", labels=labels)
    return to_label.transform(scored).select("external_job_id", "source_platform", "predicted_language")


def train_language_classifier(deduped: DataFrame, reviews: DataFrame) -> DataFrame:
    """Learn the description language from reviews and label every deduplicated posting.

    The postings' keys and descriptions are checkpointed once, so training
    and scoring do not each repeat the dedup; the examples (one per review)
    are persisted while the label index and the model are fitted.
    """
    ensure_checkpoint_dir(deduped.sparkSession)
    deduped = deduped.where(F.col("description").isNotNull()).select(*KEY, "description").checkpoint()
    examples = language_examples(deduped, reviews).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model, labels = fit_language_model(examples)
    finally:
        examples.unpersist()
    return predict_language(model, labels, deduped)


def _relevance_features(df: DataFrame) -> DataFrame:
    category = rules.job_category("title")
    return df.select(
        "*",
        F.coalesce(F.col("title"), F.lit("")).alias("_title"),
        rules.is_relevant("title", category).cast("double").alias("_rule_kept"),
        *[(category == c).cast("double").alias(f"_cat_{c}") for c in rules.JOB_CATEGORIES],
    )


def fit_relevance_model(examples: DataFrame, features: int = 1 << 14) -> PipelineModel:
    """Logistic regression over title words plus the title rule's decision and category."""
    category_cols = [f"_cat_{c}" for c in rules.JOB_CATEGORIES]
    pipeline = Pipeline(
        stages=[
            _words("_title", "_words"),
            HashingTF(inputCol="_words", outputCol="_tf", numFeatures=features),
            VectorAssembler(inputCols=["_tf", "_rule_kept", *category_cols], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=200),
        ]
    )
    return pipeline.fit(examples)


def train_relevance_classifier(deduped: DataFrame, reviews: DataFrame) -> DataFrame:
    """Learn which postings are relevant data roles; score every deduplicated posting.

    Only keys and titles are needed, so that narrow slice of the deduplicated
    table is checkpointed once and read by both training and scoring.
    """
    ensure_checkpoint_dir(deduped.sparkSession)
    deduped = deduped.select(*KEY, "title").checkpoint()
    labelled = reviews.where(F.col("relevant_label").isNotNull()).select(
        *KEY, F.col("relevant_label").cast("double").alias("label")
    )
    examples = _relevance_features(labelled.join(deduped.select(*KEY, "title"), KEY))
    examples = examples.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_relevance_model(examples)
    finally:
        examples.unpersist()
    scored = model.transform(_relevance_features(deduped.select(*KEY, "title")))
    score = F.get(vector_to_array("probability"), 1)
    return scored.select(
        "external_job_id", "source_platform", score.alias("score"), (score >= 0.5).alias("relevant")
    )
