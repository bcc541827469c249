"""Audits of the raw capture layer: how each rule treats every distinct raw
value, and per-file and per-posting capture profiles.

Rules are applied after grouping on the distinct raw value, so each regular
expression runs once per distinct text rather than once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirewire.functions import rules

RAW_COLUMNS = [
    "id",
    "title",
    "company",
    "description",
    "url",
    "source",
    "date",
    "location",
    "level",
    "as3_job_id",
    "source_platform",
    "source_file",
    "file_modification_time",
]


def posted_date_parse_audit(raw: DataFrame) -> DataFrame:
    """How every distinct publication-date text parses, with its row count."""
    counts = raw.groupBy(F.col("date").alias("date_text")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("date_text", rules.posted_date("date_text").alias("posted_date"), "rows")


def snapshot_date_audit(raw: DataFrame) -> DataFrame:
    """Capture date read from each landed file's path, with upload time and rows."""
    files = raw.groupBy("source_file").agg(
        F.max("file_modification_time").alias("file_modification_time"), F.count(F.lit(1)).alias("rows")
    )
    return files.select(
        "source_file", rules.snapshot_date("source_file").alias("scraped_date"), "file_modification_time", "rows"
    )


def title_classification_audit(raw: DataFrame) -> DataFrame:
    """Role category and keep decision for every distinct raw title."""
    titles = raw.groupBy("title").agg(F.count(F.lit(1)).alias("rows"))
    category = rules.job_category("title")
    return titles.select(
        "title",
        category.alias("job_category"),
        rules.is_relevant("title", category).alias("kept"),
        "rows",
    )


def origin_site_audit(raw: DataFrame) -> DataFrame:
    """Normalised origin site and capture method for every distinct raw origin."""
    origins = raw.groupBy(F.col("source").alias("origin_site_raw")).agg(F.count(F.lit(1)).alias("rows"))
    return origins.select(
        "origin_site_raw",
        rules.origin_site("origin_site_raw").alias("origin_site"),
        rules.capture_method("origin_site_raw").alias("capture_method"),
        "rows",
    )


def keyless_rows(raw: DataFrame) -> DataFrame:
    """Raw rows without a job id, unchanged; the empty string is a key and stays out."""
    return raw.where(F.col("as3_job_id").isNull())


def duplicate_records(raw: DataFrame) -> DataFrame:
    """Groups of raw rows identical in every column (nulls equal), with their size.

    Rows are compared by 128 bits of hashes, so the shuffle carries no
    descriptions.  A hash skips nulls; the null flags beside the values keep
    rows apart that hold the same texts in other columns.
    """
    flags = [F.col(c).isNull() for c in RAW_COLUMNS]
    digests = [F.xxhash64(F.lit(seed), *RAW_COLUMNS, *flags).alias(f"_h{seed}") for seed in (1, 2)]
    groups = raw.groupBy("source_file", "id", "as3_job_id", *digests).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select("source_file", "id", "as3_job_id", "copies")


def employer_name_variants(raw: DataFrame) -> DataFrame:
    """Employer spellings that fold to the same name (case, blanks, no-break spaces)."""
    spellings = (
        raw.where(F.col("company").isNotNull())
        .groupBy("company")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("employer_key", rules.fold_name("company"))
    )
    grouped = spellings.groupBy("employer_key").agg(
        F.count(F.lit(1)).alias("variants"),
        F.array_sort(F.collect_list("company")).alias("spellings"),
        F.sum("rows").alias("rows"),
    )
    return grouped.where(F.col("variants") >= 2).select("employer_key", "variants", "spellings", "rows")


def capture_history(raw: DataFrame) -> DataFrame:
    """Per posting key: captures, files, first/last capture date and upload, distinct titles."""
    keyed = raw.where(F.col("as3_job_id").isNotNull()).withColumn("_scraped", rules.snapshot_date("source_file"))
    return keyed.groupBy(F.col("as3_job_id").alias("external_job_id"), "source_platform").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_distinct("source_file").alias("files"),
        F.min("_scraped").alias("first_scraped"),
        F.max("_scraped").alias("last_scraped"),
        F.min("file_modification_time").alias("first_uploaded"),
        F.max("file_modification_time").alias("last_uploaded"),
        F.count_distinct("title").alias("titles"),
    )


def snapshot_file_profile(raw: DataFrame) -> DataFrame:
    """Per landed file: rows, keyless rows, distinct keys and keys seen there first.

    One scan: rows are first reduced to (feed, key, file) groups -- keyless
    rows form one group per file -- and a key is new in a file when no file
    uploaded strictly earlier holds it.  The per-key first upload is a window
    over the key's distinct files, bounded by the number of snapshots however
    often the key repeats.
    """
    per_key_file = raw.groupBy("source_platform", "as3_job_id", "source_file").agg(
        F.count(F.lit(1)).alias("_n"), F.max("file_modification_time").alias("_t")
    )
    keyed = F.col("as3_job_id").isNotNull()
    first = F.min("_t").over(Window.partitionBy("source_platform", "as3_job_id"))
    flagged = per_key_file.withColumn("_new", keyed & (F.col("_t") == first))
    files = flagged.groupBy("source_file").agg(
        F.max("_t").alias("file_modification_time"),
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(~keyed, F.col("_n"))), F.lit(0)).alias("keyless_rows"),
        F.count("as3_job_id").alias("distinct_keys"),
        F.count_if("_new").alias("new_keys"),
    )
    return files.select(
        "source_file",
        rules.snapshot_date("source_file").alias("scraped_date"),
        "file_modification_time",
        F.col("rows").cast("long").alias("rows"),
        F.col("keyless_rows").cast("long").alias("keyless_rows"),
        "distinct_keys",
        "new_keys",
    )


def new_postings_per_snapshot(raw: DataFrame) -> DataFrame:
    """Per feed and capture date: distinct keys captured, and those captured for the first time."""
    dated = (
        raw.where(F.col("as3_job_id").isNotNull())
        .withColumn("scraped_date", rules.snapshot_date("source_file"))
        .where(F.col("scraped_date").isNotNull())
        .select("source_platform", "as3_job_id", "scraped_date")
        .dropDuplicates()
    )
    first = dated.withColumn(
        "_first", F.min("scraped_date").over(Window.partitionBy("source_platform", "as3_job_id"))
    )
    return first.groupBy("source_platform", "scraped_date").agg(
        F.count(F.lit(1)).alias("captured"),
        F.count_if(F.col("scraped_date") == F.col("_first")).alias("new"),
    )


def dominance_count(df: DataFrame, group: list[str], x: str, y: str, out: str) -> DataFrame:
    """For every row, the number of rows of its group with a strictly larger
    ``x`` and a strictly smaller ``y`` (both long columns).

    Exact, and without pairing rows: rows are ranked by ``x`` and counted in
    ``log2(n)`` merge rounds.  In round ``k`` each block of ``2^(k+1)``
    consecutive ranks is split in two halves; every row of the lower half
    adds the number of upper-half rows with a smaller ``y`` (a running count
    over the block ordered by ``y``).  Every pair of rows meets in exactly one
    round.  Rows tied on ``x`` are ranked by ascending ``y`` so that they never
    count each other.
    """
    ranked = df.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*group).orderBy(F.col(x), F.col(y))) - 1
    ).withColumn(out, F.lit(0).cast("long"))
    largest = ranked.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    rounds = max(1, (int(largest) - 1).bit_length())
    for k in range(rounds):
        block = F.floor(F.col("_r") / F.lit(2 ** (k + 1)))
        upper = (F.floor(F.col("_r") / F.lit(2**k)) % 2).cast("long")
        w = (
            Window.partitionBy(*group, "_block")
            .orderBy(F.col(y))
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        ranked = (
            ranked.withColumn("_block", block)
            .withColumn("_upper", upper)
            .withColumn(
                out,
                F.col(out)
                + F.when(F.col("_upper") == 0, F.coalesce(F.sum("_upper").over(w), F.lit(0))).otherwise(0),
            )
            .drop("_block", "_upper")
        )
    return ranked.drop("_r")


def late_upload_report(raw: DataFrame) -> DataFrame:
    """Files overtaken by newer snapshots of the same feed that were uploaded earlier.

    ``overtaken`` counts files of the same feed with a strictly later capture
    date and a strictly earlier upload time.
    """
    files = (
        raw.groupBy("source_file", "source_platform")
        .agg(F.max("file_modification_time").alias("file_modification_time"))
        .withColumn("scraped_date", rules.snapshot_date("source_file"))
        .where(F.col("scraped_date").isNotNull())
        .withColumn("_x", F.unix_date("scraped_date").cast("long"))
        .withColumn("_y", F.unix_micros("file_modification_time"))
    )
    counted = dominance_count(files, ["source_platform"], "_x", "_y", "overtaken")
    return counted.where(F.col("overtaken") >= 1).select(
        "source_file", "source_platform", "scraped_date", "file_modification_time", "overtaken"
    )
