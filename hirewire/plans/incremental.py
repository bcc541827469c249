"""Incremental jobs: keep the cleaned table and the technology mart current
by merging batches of raw rows instead of rebuilding them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewire.operators import marts, merge, postings
from hirewire.plans import versions
from hirewire.plans.cleaning import raw_postings
from hirewire.plans.marts import tech_terms
from hirewire.session import new_work_dir

# Upload-time cut that splits the raw table into an initial and a later batch.
DEFAULT_SPLIT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


class MaintainedStore:
    """State, cleaned table and technology mart below one folder, versioned per merge."""

    def __init__(self, spark: SparkSession, root: str, terms: DataFrame | None, template_raw: DataFrame):
        self.spark = spark
        self.root = root
        self.terms = terms
        conformed = postings.conform_postings(template_raw)
        self._empty_state = merge.empty_like(postings.latest_captures(conformed))
        self._empty_silver = merge.empty_like(postings.clean_postings(template_raw))
        self._empty_tech = (
            merge.empty_like(marts.posting_technologies(self._empty_silver, terms)) if terms is not None else None
        )
        self._writers = {name: versions.VersionWriter(self.table(name)) for name in ("state", "silver", "technologies")}

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str, version: int | None, empty: DataFrame) -> DataFrame:
        return empty if version is None else versions.read_version(self.spark, self.table(name), version)

    def merge(self, batch_raw: DataFrame, version: int) -> None:
        """Merge one batch of raw rows as ``version``; merging a version again is a no-op."""
        prior = versions.latest_before(self.spark, self.table("state"), version)
        state = self._read("state", prior, self._empty_state)
        silver = self._read("silver", prior, self._empty_silver)
        tech = self._read("technologies", prior, self._empty_tech) if self.terms is not None else None
        result = merge.merge_batch(state, silver, postings.conform_postings(batch_raw), tech, self.terms)
        # Tables are written newest-dependent last: the state version marks the merge done.
        self._writers["silver"].write(result.silver, version)
        if result.technologies is not None:
            self._writers["technologies"].write(result.technologies, version)
        self._writers["state"].write(result.state, version)

    def silver(self) -> DataFrame:
        return versions.read_latest(self.spark, self.table("silver"), self._empty_silver).select(
            *postings.SILVER_COLUMNS
        )

    def technologies(self) -> DataFrame:
        return versions.read_latest(self.spark, self.table("technologies"), self._empty_tech).select(
            *marts.TECHNOLOGY_COLUMNS
        )


def merge_in_batches(
    spark: SparkSession, raw: DataFrame, terms: DataFrame | None, split: dt.datetime, work: str
) -> MaintainedStore:
    store = MaintainedStore(spark, work, terms, raw)
    cut = F.lit(split.isoformat()).cast("timestamp")
    store.merge(raw.where(F.col("file_modification_time") < cut), 1)
    store.merge(raw.where(F.col("file_modification_time") >= cut), 2)
    return store


def merge_silver_incremental(spark: SparkSession, root: str, split: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """Cleaned table maintained by merging uploads before ``split``, then the rest."""
    store = merge_in_batches(spark, raw_postings(spark, root), None, split, new_work_dir(spark, "merge_silver"))
    return store.silver()


def merge_technologies_incremental(spark: SparkSession, root: str, split: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """Technology mart maintained by re-tagging only postings whose winner changed."""
    store = merge_in_batches(
        spark, raw_postings(spark, root), tech_terms(spark, root), split, new_work_dir(spark, "merge_tech")
    )
    return store.technologies()
