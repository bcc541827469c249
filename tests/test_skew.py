"""A key holding most rows reaches the shuffle pre-reduced (made-up captures)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hirewire.operators import postings


def _shuffle_records(df) -> int:
    """Records written by every shuffle of an executed plan (sum over exchanges)."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    total = 0
    pending = [plan]
    while pending:
        node = pending.pop()
        name = node.getClass().getName().rsplit(".", 1)[-1]
        if name == "AdaptiveSparkPlanExec":
            pending.append(node.executedPlan())
            continue
        if name.endswith("QueryStageExec"):
            pending.append(node.plan())
            continue
        if name == "ShuffleExchangeExec":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        children = node.children()
        for i in range(children.size()):
            pending.append(children.apply(i))
    return total


def test_hot_key_is_reduced_before_the_dedup_shuffle(spark, tmp_path):
    t = dt.datetime(2026, 1, 1)
    hot = spark.range(0, 20000).select(
        F.col("id").cast("string").alias("id"),
        F.lit("Data Engineer").alias("title"),
        F.lit("Talentbro Staffing A/S").alias("company"),
        F.concat(F.lit("python "), F.col("id").cast("string")).alias("description"),
        F.lit(None).cast("string").alias("url"),
        F.lit("www.board.example (Crawler)").alias("source"),
        F.lit("1 March 2026").alias("date"),
        F.lit(None).cast("string").alias("location"),
        F.lit(None).cast("string").alias("level"),
        F.when(F.col("id") % 3 == 0, F.col("id").cast("string")).otherwise(F.lit("")).alias("as3_job_id"),
        F.lit("as3").alias("source_platform"),
        F.lit("/landing/as3/scan_2026-03-01.json").alias("source_file"),
        F.lit(t).alias("file_modification_time"),
    ).repartition(4)
    hot.write.parquet(str(tmp_path / "raw"))
    hot = spark.read.parquet(str(tmp_path / "raw"))
    tasks = hot.rdd.getNumPartitions()
    deduped = postings.dedup_latest(postings.conform_postings(hot))
    keys = hot.where("as3_job_id <> ''").count() + 1
    assert deduped.count() == keys
    written = _shuffle_records(deduped)
    assert keys <= written <= keys + tasks
