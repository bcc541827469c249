"""Employer identity across spellings and feeds, repost clusters and
cross-feed coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirewire.functions import rules
from hirewire.operators.marts import posting_trends
from hirewire.operators.postings import KEY

# Legal-form suffixes dropped when reducing an employer name to its firm:
# Danish, Swedish, Norwegian, German, English and Dutch company forms.
LEGAL_SUFFIXES = [
    "a/s",
    "aps",
    "i/s",
    "k/s",
    "p/s",
    "amba",
    "a.m.b.a.",
    "ab",
    "publ",
    "as",
    "asa",
    "oy",
    "oyj",
    "gmbh",
    "ag",
    "se",
    "ltd",
    "limited",
    "plc",
    "inc",
    "llc",
    "corp",
    "co",
    "bv",
    "nv",
]

# Days between two publications of the same employer and title that still
# make them one repost chain.
REPOST_GAP_DAYS = 30


def firm_key(name: Column | str) -> Column:
    """Canonical firm key of an employer spelling.

    Folds case and white space (no-break spaces included), separates a legal
    form glued to the name (``AcmeA/S``), drops trailing legal forms and
    punctuation (a dangling ``&`` and final dots too), and collapses what is left to single spaces.
    """
    folded = rules.fold_name(name)
    suffixes = "|".join(s.replace(".", r"\.") for s in LEGAL_SUFFIXES)
    spaced = F.regexp_replace(folded, r"(?<=\p{L})(a/s|aps)$", " $1")
    no_punct = F.regexp_replace(spaced, r"[,()]", " ")
    stripped = F.regexp_replace(no_punct, rf"(\s+({suffixes})\.?)+\s*$", "")
    stripped = F.regexp_replace(stripped, r"[\s&.]+$", "")
    key = F.btrim(F.regexp_replace(stripped, r"(?U)\s+", " "), F.lit(" "))
    return F.when(key != "", key)


def employer_canonicalization(spellings: DataFrame) -> DataFrame:
    """Map every employer spelling to one canonical firm name.

    ``spellings`` holds an ``employer`` column (one row per occurrence).  The
    canonical name of a firm is its most frequent spelling, ties to the
    spelling that sorts first.  Counting happens per spelling first (a
    partial aggregate), so a dominant firm is combined before the shuffle.
    """
    counts = (
        spellings.where(F.col("employer").isNotNull())
        .groupBy("employer")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("employer_key", firm_key("employer"))
        .where(F.col("employer_key").isNotNull())
    )
    per_firm = Window.partitionBy("employer_key")
    pick = Window.partitionBy("employer_key").orderBy(F.desc("rows"), F.asc("employer"))
    return (
        counts.withColumn(
            "canonical_employer",
            F.first("employer").over(pick.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        )
        .withColumn("variants", F.count(F.lit(1)).over(per_firm))
        .withColumn("firm_rows", F.sum("rows").over(per_firm))
        .select("employer", "employer_key", "canonical_employer", "variants", "rows", "firm_rows")
    )


def canonical_month_totals(trends: DataFrame, canonical: DataFrame) -> DataFrame:
    """Monthly dated postings per canonical firm, every spelling of a firm counted once.

    ``canonical`` is the output of :func:`employer_canonicalization`; its
    firm names are attached by firm key (one row per key), so the join never
    multiplies trend rows.  A null employer stays its own group.
    """
    names = canonical.select("employer_key", "canonical_employer").dropDuplicates(["employer_key"])
    keyed = trends.withColumn("employer_key", firm_key("employer"))
    totals = keyed.groupBy("employer_key", "posted_month").agg(
        F.sum("posting_count").cast("long").alias("postings"),
        F.count_distinct("employer").alias("spellings"),
    )
    return totals.join(names, "employer_key", "left").select(
        "employer_key", "canonical_employer", "posted_month", "postings", "spellings"
    )


def repost_clusters(deduped: DataFrame, gap_days: int = REPOST_GAP_DAYS) -> DataFrame:
    """Postings that look like reposts of one job: same feed, employer and title
    (after folding), published at most ``gap_days`` apart, chained.

    Links only join postings of one (feed, employer, title) group, and on a
    single time axis the connected components are exactly the runs of
    publication dates whose consecutive gaps are at most ``gap_days``.  So the
    group is first reduced to its distinct dates (bounded by the calendar,
    however many postings share a date), runs are found with a window over
    those dates, and postings are joined back to their run.  No pairs of
    postings are ever formed.
    """
    nodes = (
        deduped.withColumn("posted_date", rules.posted_date("date_raw"))
        .withColumn("_emp", rules.fold_name("employer"))
        .withColumn("_title", rules.fold_name("title"))
        .where(F.col("_emp").isNotNull() & F.col("_title").isNotNull() & F.col("posted_date").isNotNull())
        .select(*KEY, "_emp", "_title", "posted_date")
    )
    group = ["source_platform", "_emp", "_title"]
    days = nodes.groupBy(*group, "posted_date").agg(
        F.count(F.lit(1)).alias("_n"), F.min("external_job_id").alias("_min_id")
    )
    by_date = Window.partitionBy(*group).orderBy("posted_date")
    gap = F.datediff(F.col("posted_date"), F.lag("posted_date").over(by_date))
    runs = days.withColumn("_start", F.when(gap.isNull() | (gap > gap_days), 1).otherwise(0)).withColumn(
        "_run", F.sum("_start").over(by_date.rowsBetween(Window.unboundedPreceding, 0))
    )
    per_run = Window.partitionBy(*group, "_run")
    sized = runs.withColumn("cluster_size", F.sum("_n").over(per_run)).withColumn(
        "cluster_id", F.min("_min_id").over(per_run)
    )
    clustered = sized.where(F.col("cluster_size") >= 2).select(*group, "posted_date", "cluster_id", "cluster_size")
    return nodes.join(clustered, [*group, "posted_date"]).select(
        "external_job_id", "source_platform", "cluster_id", F.col("cluster_size").cast("long").alias("cluster_size")
    )


def repost_aware_trends(silver: DataFrame, clusters: DataFrame) -> DataFrame:
    """Monthly trends in which the first published posting of each repost cluster stands for all of them.

    ``clusters`` is the output of :func:`repost_clusters`.  Postings in no
    cluster all count; cluster members missing from ``silver`` don't.
    """
    dated = silver.where(F.col("posted_date").isNotNull()).join(clusters.select(*KEY, "cluster_id"), KEY, "left")
    job = Window.partitionBy("source_platform", F.coalesce("cluster_id", "external_job_id")).orderBy("posted_date", "external_job_id")
    first = dated.withColumn("_rank", F.row_number().over(job)).where(F.col("_rank") == 1)
    return posting_trends(first)


def cross_source_coverage(main: DataFrame, cards: DataFrame) -> DataFrame:
    """How many postings of the search-card feed also appear in the main feed.

    Postings are matched across feeds on folded employer and title, since the
    feeds use unrelated ids.  One row per card search category (``scope`` =
    ``category``) and one for all categories together (``scope`` =
    ``overall``, counting each card posting once): card postings, those
    matched, and the share matched.  Both levels come from one rollup.
    """
    lines = F.split(F.col("cardText"), "\n")
    card_postings = (
        cards.where(F.col("jobId").isNotNull())
        .select(
            "jobId",
            F.lower(F.btrim(F.col("category"))).alias("category"),
            rules.fold_name(F.get(lines, 1)).alias("_emp"),
            rules.fold_name(F.get(lines, 0)).alias("_title"),
        )
        .dropDuplicates(["jobId", "category"])
    )
    main_keys = (
        main.where(F.col("as3_job_id").isNotNull())
        .select(rules.fold_name("company").alias("_emp"), rules.fold_name("title").alias("_title"))
        .where(F.col("_emp").isNotNull() & F.col("_title").isNotNull())
        .dropDuplicates()
        .withColumn("_in_main", F.lit(True))
    )
    flagged = card_postings.join(main_keys, ["_emp", "_title"], "left")
    per_posting = flagged.select("jobId", "category", F.coalesce("_in_main", F.lit(False)).alias("_matched"))
    rolled = per_posting.rollup("category").agg(
        F.grouping("category").alias("_all"),
        F.count_distinct("jobId").alias("card_postings"),
        F.count_distinct(F.when(F.col("_matched"), F.col("jobId"))).alias("matched_postings"),
    )
    return rolled.select(
        F.when(F.col("_all") == 1, F.lit("overall")).otherwise(F.lit("category")).alias("scope"),
        "category",
        "card_postings",
        "matched_postings",
        (F.col("matched_postings") / F.col("card_postings")).alias("coverage"),
    )
