"""Analyses over the cleaned posting table and the marts.

Shares divide by totals computed with windows over already-aggregated
groups (a few rows each), never by a cross join or a second pass, and every
count is an aggregate with a map-side partial step, so a dominant employer or
category is combined before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirewire.functions import rules
from hirewire.operators.marts import EVALUATION_COLUMNS
from hirewire.operators.postings import KEY
from hirewire.session import ensure_checkpoint_dir


def _date(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, str) else value.isoformat()).cast("date")


def _timestamp(value: dt.datetime | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.timestamp_micros(F.lit(int(value.timestamp() * 1_000_000)))
    return F.to_timestamp(F.lit(value))


def month_of(value: dt.date | str | Column) -> Column:
    """posted_month value (first day, 00:00 UTC) of the month holding a date."""
    return rules.month_start(_date(value))


def previous_month_of(as_of: dt.date | str | Column) -> Column:
    """posted_month value of the calendar month before ``as_of``'s month."""
    return rules.month_start(F.add_months(F.trunc(_date(as_of), "month"), -1))


# ---------------------------------------------------------------- trends ----


def employer_totals(trends: DataFrame, month: dt.date | str | Column) -> DataFrame:
    """Postings per employer (exact spelling, null a group) in one month, over categories."""
    return (
        trends.where(F.col("posted_month") == month_of(month))
        .groupBy("employer")
        .agg(F.sum("posting_count").cast("long").alias("total"))
    )


def rank_employers(trends: DataFrame, month: dt.date | str | Column) -> DataFrame:
    """Every employer of a month ranked by total, ties sharing a rank.

    The rank is 1 + the number of employers with a larger total, computed on
    the distinct totals (a far smaller set than the employers) and joined back,
    so no window ever holds all employers of the month.  The month's totals
    are checkpointed first, so both uses read them instead of rebuilding the
    cleaned table twice.
    """
    ensure_checkpoint_dir(trends.sparkSession)
    totals = employer_totals(trends, month).checkpoint()
    by_total = totals.groupBy("total").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.desc("total")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_total.select("total", (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    return totals.join(ranks, "total").select("employer", "total", "rank")


def trends_for_month(trends: DataFrame, as_of: dt.date | str | Column) -> DataFrame:
    """Trend rows of the calendar month before ``as_of``'s month."""
    return trends.where(F.col("posted_month") == previous_month_of(as_of))


def top_employers_last_month(trends: DataFrame, as_of: dt.date | str | Column, k: int = 10) -> DataFrame:
    """The ``k`` employers with most postings in the month before ``as_of``.

    Ties at the cut go to the employer that sorts first, null last.
    """
    totals = (
        trends_for_month(trends, as_of)
        .groupBy("employer")
        .agg(F.sum("posting_count").cast("long").alias("n"))
    )
    return totals.orderBy(F.desc("n"), F.asc_nulls_last("employer")).limit(k)


def employer_category_totals(trends: DataFrame) -> DataFrame:
    """Dated postings per employer and role category over the whole period."""
    return trends.groupBy("employer", "job_category").agg(F.sum("posting_count").cast("long").alias("postings"))


def _month_index(ts: Column) -> Column:
    day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
    return F.year(day) * 12 + F.month(day)


def employer_month_growth(trends: DataFrame) -> DataFrame:
    """Month-over-month change of each employer's total.

    ``previous`` is the employer's total of the calendar month just before,
    0 when the employer did not post then.  The window runs over one
    employer's months, which stays small however many postings they have.
    """
    totals = trends.groupBy("employer", "posted_month").agg(F.sum("posting_count").cast("long").alias("postings"))
    w = Window.partitionBy("employer").orderBy("posted_month")
    prior = totals.withColumn("_pi", F.lag(_month_index(F.col("posted_month"))).over(w)).withColumn(
        "_pp", F.lag("postings").over(w)
    )
    previous = F.when(F.col("_pi") == _month_index(F.col("posted_month")) - 1, F.col("_pp")).otherwise(F.lit(0))
    return prior.select(
        "employer",
        "posted_month",
        "postings",
        previous.cast("long").alias("previous"),
        (F.col("postings") - previous).cast("long").alias("change"),
    )


# ---------------------------------------------------------------- silver ----


def _dated(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("posted_date").isNotNull()).withColumn(
        "posted_month", rules.month_start("posted_date")
    )


def category_mix_by_month(silver: DataFrame) -> DataFrame:
    """Dated postings per month and role category, with the category's share of the month."""
    counts = _dated(silver).groupBy("posted_month", "job_category").agg(F.count(F.lit(1)).alias("postings"))
    month_total = F.sum("postings").over(Window.partitionBy("posted_month"))
    return counts.withColumn("share", F.col("postings") / month_total)


def language_mix_by_month(silver: DataFrame) -> DataFrame:
    """Dated postings per month and guessed language."""
    return _dated(silver).groupBy("posted_month", "language_guess").agg(F.count(F.lit(1)).alias("postings"))


def seniority_mix_by_category(silver: DataFrame) -> DataFrame:
    """Postings per role category and stated seniority, with the share of the category."""
    counts = silver.groupBy("job_category", "seniority_raw").agg(F.count(F.lit(1)).alias("postings"))
    return counts.withColumn("share", F.col("postings") / F.sum("postings").over(Window.partitionBy("job_category")))


def origin_site_mix(silver: DataFrame) -> DataFrame:
    """Postings per origin board and capture method, with the share of all postings.

    The total is a window over the aggregated (board, method) groups -- a
    handful of rows -- so the cleaned table is read once rather than once more
    for a separate count.
    """
    counts = silver.groupBy("origin_site", "capture_method").agg(F.count(F.lit(1)).alias("postings"))
    return counts.withColumn("share", F.col("postings") / F.sum("postings").over(Window.partitionBy()))


def salary_disclosure_rate(silver: DataFrame) -> DataFrame:
    """Per role category: postings, those disclosing a pay range, and the rate."""
    flagged = silver.withColumn("_has", rules.salary_range("description").isNotNull())
    return (
        flagged.groupBy("job_category")
        .agg(F.count(F.lit(1)).alias("postings"), F.count_if("_has").alias("with_salary"))
        .withColumn("rate", F.col("with_salary") / F.col("postings"))
    )


def posting_age_at_capture(silver: DataFrame) -> DataFrame:
    """Days from publication to capture per origin site: count, min, lower median, max, negatives."""
    aged = silver.where(F.col("posted_date").isNotNull() & F.col("scraped_date").isNotNull()).withColumn(
        "_age", F.datediff("scraped_date", "posted_date")
    )
    return aged.groupBy("origin_site").agg(
        F.count(F.lit(1)).alias("postings"),
        F.min("_age").cast("int").alias("min_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _age)").cast("int").alias("median_days"),
        F.max("_age").cast("int").alias("max_days"),
        F.count_if(F.col("_age") < 0).alias("negative"),
    )


def language_score_profile(silver: DataFrame, threshold: int = rules.DANISH_THRESHOLD) -> DataFrame:
    """Postings per Danish-letter score, with the language the rule assigns to that score."""
    scored = silver.select(rules.danish_score("description").alias("score"))
    counts = scored.groupBy("score").agg(F.count(F.lit(1)).alias("postings"))
    guess = F.when(F.col("score") >= threshold, F.lit("danish")).otherwise(F.lit("english"))
    return counts.select("score", guess.alias("language_guess"), "postings")


def undated_postings(enriched: DataFrame) -> DataFrame:
    """Kept postings whose publication date does not parse, with the raw date text."""
    return enriched.where(F.col("_kept") & F.col("posted_date").isNull()).select(
        "external_job_id", "source_platform", "employer", "job_category", "date_raw"
    )


def approx_distinct_employers_by_month(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct employer spellings per publication month (HyperLogLog++)."""
    dated = _dated(silver).where(F.col("employer").isNotNull())
    return dated.groupBy("posted_month").agg(F.approx_count_distinct("employer", rsd).alias("employers"))


def approx_description_length_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of description length per category."""
    lengths = silver.where(F.col("description").isNotNull()).withColumn("_len", F.length("description"))
    q = F.percentile_approx("_len", [0.5, 0.9, 0.99], accuracy)
    return lengths.groupBy("job_category").agg(F.count(F.lit(1)).alias("postings"), q.alias("_q")).select(
        "job_category",
        "postings",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


# ----------------------------------------------------------- evaluation ----


def latest_postings(feed: DataFrame, n: int = 4) -> DataFrame:
    """The ``n`` most recently published postings of the feed (undated last)."""
    return feed.orderBy(
        F.desc_nulls_last("posted_date"), F.asc("external_job_id"), F.asc("source_platform")
    ).limit(n).select("external_job_id", "source_platform", "title", "employer", "posted_date", "job_category")


def poll_since(feed: DataFrame, cursor: dt.date | str | Column) -> DataFrame:
    """Feed rows captured strictly after the caller's date cursor."""
    return feed.where(F.col("scraped_date") > _date(cursor))


def poll_by_upload_time(silver: DataFrame, cursor: dt.datetime | str | Column) -> DataFrame:
    """Feed rows uploaded at or after the caller's timestamp cursor (inclusive),
    so same-instant and late-uploaded rows are never skipped."""
    return silver.where(F.col("_ingested_at") >= _timestamp(cursor)).select(*EVALUATION_COLUMNS, "_ingested_at")


# ---------------------------------------------------------- technologies ----


def _exploded_terms(tech: DataFrame, *extra: str) -> DataFrame:
    return tech.select(*KEY, *extra, F.explode("mentioned_technologies").alias("canonical_term"))


def term_frequency(tech: DataFrame) -> DataFrame:
    """Postings mentioning each technology."""
    return _exploded_terms(tech).groupBy("canonical_term").agg(F.count(F.lit(1)).alias("postings"))


def postings_with_all_terms(tech: DataFrame, terms: list[str]) -> DataFrame:
    """Tagged postings whose term array holds every given term.

    ``tech`` carries ``title`` and ``employer`` (see
    :func:`hirewire.operators.marts.posting_technologies`).
    """
    cond = F.lit(True)
    for t in terms:
        cond = cond & F.array_contains("mentioned_technologies", t)
    return tech.where(cond).select("external_job_id", "source_platform", "title", "employer", "mentioned_technologies")


def technology_trends_monthly(tech: DataFrame) -> DataFrame:
    """Postings mentioning each technology per publication month (``tech`` carries ``posted_date``)."""
    dated = tech.where(F.col("posted_date").isNotNull()).withColumn("posted_month", rules.month_start("posted_date"))
    return (
        _exploded_terms(dated, "posted_month")
        .groupBy("canonical_term", "posted_month")
        .agg(F.count(F.lit(1)).alias("postings"))
    )


def technology_pairs(tech: DataFrame) -> DataFrame:
    """How many postings mention both terms of each unordered pair.

    Pairs are formed inside one posting's sorted term array, whose length is
    bounded by the dictionary size, and counted with a partial aggregate.
    """
    t = F.col("mentioned_technologies")
    pairs = F.flatten(
        F.transform(
            t,
            lambda a, i: F.transform(F.slice(t, i + 2, F.greatest(F.size(t) - i - 1, F.lit(0))), lambda b: F.struct(a.alias("term_a"), b.alias("term_b"))),
        )
    )
    exploded = tech.where(F.size(t) >= 2).select(F.explode(pairs).alias("p"))
    return exploded.groupBy(F.col("p.term_a").alias("term_a"), F.col("p.term_b").alias("term_b")).agg(
        F.count(F.lit(1)).alias("postings")
    )


def technology_share_by_category(all_tech: DataFrame) -> DataFrame:
    """Share of each role category's postings that mention each technology.

    ``all_tech`` holds every cleaned posting with its (possibly empty) term
    array and ``job_category``.  Each posting contributes its terms plus one
    null marker, so one aggregate yields both the per-term counts and the
    category's posting count; a window over one category's handful of terms
    attaches the total.
    """
    marked = all_tech.select(
        "job_category",
        F.explode(F.concat("mentioned_technologies", F.array(F.lit(None).cast("string")))).alias("canonical_term"),
    )
    counts = marked.groupBy("job_category", "canonical_term").agg(F.count(F.lit(1)).alias("postings"))
    total = F.max(F.when(F.col("canonical_term").isNull(), F.col("postings"))).over(Window.partitionBy("job_category"))
    return (
        counts.withColumn("category_postings", total)
        .where(F.col("canonical_term").isNotNull())
        .select(
            "job_category",
            "canonical_term",
            "postings",
            "category_postings",
            (F.col("postings") / F.col("category_postings")).alias("share"),
        )
    )


def employer_technology_profile(tech: DataFrame) -> DataFrame:
    """Postings per employer (exact spelling) and technology (``tech`` carries ``employer``)."""
    return _exploded_terms(tech, "employer").groupBy("employer", "canonical_term").agg(
        F.count(F.lit(1)).alias("postings")
    )


# ---------------------------------------------------------------- feeds -----


def freshness(raw_uploads: DataFrame, as_of: dt.datetime | str | Column | None = None) -> DataFrame:
    """Age of each feed's newest upload and its status: error past 50 h, warn past 26 h."""
    now = F.current_timestamp() if as_of is None else _timestamp(as_of)
    newest = raw_uploads.groupBy("source_platform").agg(F.max("file_modification_time").alias("newest_upload"))
    age = (F.unix_micros(now) - F.unix_micros(F.col("newest_upload"))) / F.lit(3_600_000_000.0)
    status = F.when(F.col("age_hours") > 50, "error").when(F.col("age_hours") > 26, "warn").otherwise("pass")
    return newest.withColumn("age_hours", age).withColumn("status", status)


def pending_uploads(listing: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Local ``*.json`` files whose name has not landed for their feed.

    ``landed_files`` holds ``source_platform`` and ``source_file``; names
    compare exactly, case-sensitively, on the text after the last ``/``.
    """
    candidates = listing.where(F.col("file_name").endswith(".json"))
    landed = landed_files.select(
        "source_platform", F.substring_index("source_file", "/", -1).alias("file_name")
    ).dropDuplicates()
    return candidates.join(landed, ["source_platform", "file_name"], "left_anti").select(
        "source_platform", "file_name", "local_path", "size_bytes"
    )
