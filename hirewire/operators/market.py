"""Market questions and history over the published tables: monthly report,
skill gaps, words the dictionary lacks, distinct jobs, version history and
drift of missing values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirewire.functions import rules
from hirewire.operators.employers import REPOST_GAP_DAYS
from hirewire.operators.marts import term_condition
from hirewire.operators.postings import KEY, capture_order, conform_postings

# Fields whose change starts a new version of a posting.
VERSIONED_COLUMNS = ["title", "employer", "description", "location", "seniority_raw", "date_raw"]

# Raw fields watched for missing values, per landed dataset.
WATCHED_FIELDS = {
    "raw_postings": [
        "id", "title", "company", "description", "url", "source", "date", "location", "level", "as3_job_id",
    ],
    "card_postings": ["category", "cardText", "jobId", "description"],
}

# A word of a posting: letters, digits, '+' and '#', as in "c++", "c#" or "s3".
WORD_CHARACTERS = r"\p{L}\p{Nd}+#"

# Private-use characters that mark where a term's match begins and ends.
_OPEN, _CLOSE = "\ue000", "\ue001"


def _most_frequent(name: str, count: str) -> Column:
    """The non-null value with the highest count, ties to the least text."""
    ranked = F.when(F.col(name).isNotNull(), F.struct((-F.col(count)).alias("order"), F.col(name).alias("value")))
    return F.min(ranked)["value"]


def monthly_market_report(silver: DataFrame, salary: DataFrame, technologies: DataFrame, trends: DataFrame) -> DataFrame:
    """One row per publication month: volume, employers, leaders, pay disclosure and language.

    Takes the four published tables.  Each is reduced to its months before the
    joins, which therefore only meet a row per month; technologies first take
    their publication month from the cleaned table, on narrow columns.
    """
    month = rules.month_start("posted_date").alias("posted_month")
    dated = silver.where(F.col("posted_date").isNotNull())
    per_employer = trends.groupBy("posted_month", "employer").agg(F.sum("posting_count").alias("_n"))
    volume = per_employer.groupBy("posted_month").agg(
        F.sum("_n").alias("postings"),
        F.count("employer").alias("employers"),
        _most_frequent("employer", "_n").alias("top_employer"),
    )
    danish = dated.groupBy(month).agg(F.count_if(F.col("language_guess") == "danish").alias("danish_postings"))
    paid = (
        salary.where(F.col("posted_date").isNotNull()).groupBy(month).agg(F.count(F.lit(1)).alias("salary_postings"))
    )
    mentions = (
        technologies.select(*KEY, "mentioned_technologies")
        .join(dated.select(*KEY, month), KEY)
        .select("posted_month", F.explode("mentioned_technologies").alias("_term"))
        .groupBy("posted_month", "_term")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    leading = mentions.groupBy("posted_month").agg(_most_frequent("_term", "_n").alias("top_technology"))
    joined = volume.join(danish, "posted_month", "left").join(paid, "posted_month", "left").join(
        leading, "posted_month", "left"
    )
    return joined.select(
        "posted_month",
        "postings",
        "employers",
        "top_employer",
        "top_technology",
        F.coalesce("salary_postings", F.lit(0)).cast("long").alias("salary_postings"),
        "danish_postings",
    )


def skill_gap_ranking(technologies: DataFrame, known: list[str]) -> DataFrame:
    """Per technology outside ``known``: postings that mention it, and those
    that it alone would open because they mention nothing else unknown."""
    unknown = F.array_except("mentioned_technologies", F.lit(list(known)).cast("array<string>"))
    return (
        technologies.select(unknown.alias("_unknown"))
        .select(F.explode("_unknown").alias("canonical_term"), (F.size("_unknown") == 1).alias("_alone"))
        .groupBy("canonical_term")
        .agg(F.count(F.lit(1)).alias("postings"), F.count_if("_alone").alias("opened"))
    )


def _match_spans(text: Column, pattern: Column) -> Column:
    """Start and end (0-based, end exclusive) of every non-empty match of ``pattern``."""
    marked = F.regexp_replace(text, pattern, F.lit(f"{_OPEN}$0{_CLOSE}"))
    pieces = F.split(marked, _OPEN)
    nothing = F.array().cast("array<struct<start:int,end:int>>")

    def advance(state: Column, piece: Column) -> Column:
        length = F.locate(_CLOSE, piece) - 1
        end = state["at"] + length
        span = F.array(F.struct(state["at"].alias("start"), end.alias("end")))
        return F.struct(
            (state["at"] + F.length(piece) - 1).alias("at"),
            F.when(length > 0, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    start = F.struct(F.length(F.get(pieces, F.lit(0))).alias("at"), nothing.alias("spans"))
    return F.aggregate(F.slice(pieces, F.lit(2), F.size(pieces)), start, advance, lambda s: s["spans"])


def _without_spans(text: Column, spans: Column) -> Column:
    """``text`` with a mark inside every span, between its first and last character.

    The two characters stay, so a word that reaches into a span is joined to
    the mark, while a word that only stands next to one isn't.
    """

    def cut(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        marked = F.concat(
            state["out"],
            before,
            F.substring(text, span["start"] + 1, F.lit(1)),
            F.lit(_OPEN),
            F.substring(text, span["end"], F.lit(1)),
        )
        return F.when(
            span["end"] > state["at"], F.struct(span["end"].alias("at"), marked.alias("out"))
        ).otherwise(state)

    return F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        cut,
        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))),
    )


def uncovered_words(text: Column, terms: Column) -> Column:
    """Distinct words of ``text`` that occur at least once outside every match of ``terms``.

    ``terms`` is an array of structs with ``match_pattern`` and ``_needles``
    (see :func:`hirewire.operators.marts.term_condition`).
    """
    found = F.filter(terms, lambda t: term_condition(text, t["match_pattern"], t["_needles"]))
    spans = F.flatten(F.transform(found, lambda t: _match_spans(text, t["match_pattern"])))
    runs = F.regexp_extract_all(_without_spans(text, spans), F.lit(f"[{WORD_CHARACTERS}{_OPEN}]+"), F.lit(0))
    return F.array_distinct(F.filter(runs, lambda w: ~F.contains(w, F.lit(_OPEN)) & F.rlike(w, F.lit(r"\p{L}"))))


def uncovered_word_counts(silver: DataFrame, terms: Column, since: dt.date) -> DataFrame:
    """Dated postings before ``since`` and from it on that hold each uncovered word.

    The row with a null word counts all dated postings with a text.  The
    dictionary is one constant array (see :func:`uncovered_words`), so texts
    are matched where they are read; only words are shuffled.
    """
    text = F.translate(rules.match_text("title", "description"), _OPEN + _CLOSE, "  ")
    dated = silver.where(F.col("posted_date").isNotNull()).select(
        (F.col("posted_date") >= F.lit(since)).alias("_recent"), text.alias("_text")
    )
    words = (
        dated.where(F.col("_text").isNotNull())
        .select("_recent", uncovered_words(F.col("_text"), terms).alias("_words"))
        .select("_recent", F.explode(F.array_append("_words", F.lit(None).cast("string"))).alias("word"))
    )
    return words.groupBy("word").agg(F.count_if(~F.col("_recent")).alias("earlier"), F.count_if("_recent").alias("recent"))


def dictionary_candidates(counts: DataFrame) -> DataFrame:
    """Growth of each uncovered word's share of postings.

    ``counts`` is a written :func:`uncovered_word_counts` table; its one total
    row is read as two scalar values.
    """
    total = counts.where(F.col("word").isNull())
    share = {
        name: F.coalesce(F.try_divide(F.col(name), total.select(F.max(name)).scalar()), F.lit(0.0))
        for name in ("earlier", "recent")
    }
    return counts.where(F.col("word").isNotNull()).select(
        "word", "earlier", "recent", (share["recent"] - share["earlier"]).alias("growth")
    )


def distinct_jobs(silver: DataFrame, gap_days: int = REPOST_GAP_DAYS, preferred: str = "as3") -> DataFrame:
    """One row per job over all feeds, named by its leading posting.

    Postings with the same folded employer and title belong together while
    their capture dates are at most ``gap_days`` apart, in chains.  Postings are
    first combined per capture date, so the window that finds the chains sees
    at most one row per calendar day, however many postings a job has.  A
    posting without employer, title or capture date is a job of its own.
    """
    employer, title = rules.fold_name("employer"), rules.fold_name("title")
    linkable = F.coalesce((employer != "") & (title != ""), F.lit(False)) & F.col("scraped_date").isNotNull()
    group = ["_employer", "_title", "_single"]
    leading = F.struct(
        (F.col("source_platform") == preferred).alias("_preferred"),
        F.col("_ingested_at"),
        F.col("external_job_id"),
        F.col("source_platform"),
        F.col("title"),
        F.col("employer"),
        F.col("job_category"),
    )
    days = (
        silver.select(
            F.when(linkable, employer).alias("_employer"),
            F.when(linkable, title).alias("_title"),
            F.when(~linkable, F.struct(*KEY)).alias("_single"),
            "scraped_date",
            "source_platform",
            leading.alias("_leading"),
        )
        .groupBy(*group, "scraped_date")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.max("_leading").alias("_leading"),
            F.collect_set("source_platform").alias("_feeds"),
        )
    )
    by_date = Window.partitionBy(*group).orderBy("scraped_date")
    gap = F.datediff("scraped_date", F.lag("scraped_date").over(by_date))
    runs = days.withColumn("_starts", (gap > gap_days).cast("int")).withColumn(
        "_run", F.coalesce(F.sum("_starts").over(by_date), F.lit(0))
    )
    jobs = runs.groupBy(*group, "_run").agg(
        F.max("_leading").alias("_leading"),
        F.sum("_n").alias("postings"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_feeds")))).alias("feeds"),
        F.min("scraped_date").alias("first_scraped"),
        F.max("scraped_date").alias("last_scraped"),
    )
    named = [F.col("_leading")[c].alias(c) for c in (*reversed(KEY), "title", "employer", "job_category")]
    return jobs.select(*named, "postings", "feeds", "first_scraped", "last_scraped").select(
        "source_platform", "external_job_id", "title", "employer", "job_category",
        "postings", "feeds", "first_scraped", "last_scraped",
    )


def posting_versions(raw: DataFrame) -> DataFrame:
    """Every version of each posting with the time span in which it was the valid capture.

    The winning capture of each upload time is picked first, with the dedup's
    own tie-breaks; neighbours with equal texts then form one version.
    """
    captures = conform_postings(raw).where(F.col("external_job_id").isNotNull())
    same_upload = Window.partitionBy(*KEY, "_ingested_at").orderBy(*capture_order([F.length("description")]))
    valid = captures.withColumn("_rank", F.row_number().over(same_upload)).where(F.col("_rank") == 1)
    history = Window.partitionBy(*KEY).orderBy("_ingested_at")
    content = F.struct(*VERSIONED_COLUMNS)
    return (
        valid.select(*KEY, "_ingested_at", *VERSIONED_COLUMNS)
        .withColumn("_changed", ~content.eqNullSafe(F.lag(content).over(history)))
        .where("_changed")
        .select(
            *KEY,
            F.row_number().over(history).alias("version"),
            F.col("_ingested_at").alias("valid_from"),
            F.lead("_ingested_at").over(history).alias("valid_to"),
            *VERSIONED_COLUMNS,
        )
    )


def survival_curves(silver: DataFrame, raw: DataFrame, grace: int) -> DataFrame:
    """Share of cleaned postings still online at each age, per role category (Kaplan-Meier estimate).

    A posting's age is the number of days from its first to its last capture.  It
    has ended if its feed was captured more than ``grace`` days after that;
    otherwise it may still be online and only counts as at risk up to its age.
    Captures are reduced to a row per posting before they meet the cleaned table,
    and the curves run over at most one row per category and age.
    """
    captured = raw.select("source_platform", F.col("as3_job_id").alias("external_job_id"), rules.snapshot_date("source_file").alias("day"))
    spans = captured.where("external_job_id is not null").groupBy(*KEY).agg(F.min("day").alias("first"), F.max("day").alias("last"))
    newest = captured.groupBy("source_platform").agg(F.max("day").alias("newest"))
    known = silver.select(*KEY, "job_category").join(spans, KEY).join(F.broadcast(newest), "source_platform").where("last is not null")
    ages = known.groupBy("job_category", F.datediff("last", "first").alias("days")).agg(
        F.count("*").alias("n"), F.count_if(F.date_add("last", grace) < F.col("newest")).alias("ended")
    )
    older = Window.partitionBy("job_category").orderBy(F.desc("days"))
    at_risk = ages.withColumn("at_risk", F.sum("n").over(older)).where("ended > 0")
    younger = Window.partitionBy("job_category").orderBy("days")
    share = F.product(1 - F.col("ended") / F.col("at_risk")).over(younger)
    return at_risk.select("job_category", "days", "at_risk", "ended", share.alias("online_share"))


def missing_value_drift(datasets: dict[str, DataFrame], threshold: float) -> DataFrame:
    """Monthly share of missing values per raw field, and whether it moved by more than ``threshold``.

    A value is missing when it is null or only white space, no-break spaces
    included.  Each dataset is scanned once and reduced to a row per month.
    """
    monthly = None
    for name, df in datasets.items():
        fields = WATCHED_FIELDS[name]
        day = F.date_from_unix_date(F.floor(F.unix_seconds("file_modification_time") / 86400).cast("int"))
        missing = [F.count_if(~F.coalesce(F.col(f).rlike(r"(?U)\S"), F.lit(False))).alias(f) for f in fields]
        counted = df.groupBy(rules.month_start(day).alias("upload_month")).agg(F.count(F.lit(1)).alias("rows"), *missing)
        long = counted.select(
            F.lit(name).alias("dataset"),
            "upload_month",
            "rows",
            F.explode(F.array(*[F.struct(F.lit(f).alias("field_name"), F.col(f).alias("missing")) for f in fields])).alias("_f"),
        ).select("dataset", "upload_month", "_f.field_name", "rows", "_f.missing")
        monthly = long if monthly is None else monthly.unionByName(long)
    by_month = Window.partitionBy("dataset", "field_name").orderBy("upload_month")
    shared = monthly.withColumn("missing_share", F.col("missing") / F.col("rows")).withColumn(
        "previous_share", F.lag("missing_share").over(by_month)
    )
    moved = F.abs(F.col("missing_share") - F.col("previous_share")) > threshold + 1e-9
    return shared.withColumn("drifted", F.coalesce(moved, F.lit(False)))
