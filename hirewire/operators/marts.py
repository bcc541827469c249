"""The four published marts built from the cleaned posting table, and the
technology matching they rely on."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewire.functions import rules
from hirewire.functions.needles import required_literals
from hirewire.operators.postings import KEY, SILVER_COLUMNS

EVALUATION_COLUMNS = [
    "external_job_id",
    "source_platform",
    "title",
    "employer",
    "description",
    "url",
    "location",
    "origin_site",
    "capture_method",
    "seniority_raw",
    "job_category",
    "language_guess",
    "posted_date",
    "scraped_date",
]

TECHNOLOGY_COLUMNS = [
    "external_job_id",
    "source_platform",
    "scraped_date",
    "mentioned_technologies",
    "technology_mention_count",
]

TREND_COLUMNS = ["employer", "posted_month", "job_category", "posting_count"]

# Largest dictionary shipped to every task in one piece.  Larger dictionaries
# are matched in hash-split slices of about this size, one broadcast each.
MAX_BROADCAST_TERMS = 5000


def evaluation_feed(silver: DataFrame) -> DataFrame:
    """Fourteen-column feed of every cleaned posting, for the downstream evaluator."""
    return silver.select(*EVALUATION_COLUMNS)


def with_salary_range(silver: DataFrame) -> DataFrame:
    """Add the raw snippet of the pay range that a description discloses, or null."""
    return silver.withColumn("salary_range_raw", rules.salary_range("description"))


def postings_with_salary(silver: DataFrame) -> DataFrame:
    """Cleaned postings whose description discloses a pay range, with the raw snippet."""
    return with_salary_range(silver).where(F.col("salary_range_raw").isNotNull())


def salary_pattern_hits(silver: DataFrame) -> DataFrame:
    """What each pay-range pattern matches, per posting where any matches."""
    hits = silver.where(F.col("description").isNotNull()).select(
        *KEY, *[rules.salary_match("description", p).alias(name) for name, p in rules.SALARY_PATTERNS]
    )
    names = [name for name, _ in rules.SALARY_PATTERNS]
    return hits.withColumn("salary_range_raw", F.coalesce(*names)).where(F.col("salary_range_raw").isNotNull())


def _term_slices(terms: DataFrame) -> list[DataFrame]:
    """The dictionary as slices small enough to broadcast, each term with the
    literals every match of its pattern contains (``_needles``, null when the
    pattern gives no safe literal).

    The dictionary's size is checked first; each slice is at most
    ``MAX_BROADCAST_TERMS`` rows and is broadcast whole, so preparing it on
    the driver adds nothing the broadcast does not already ship.
    """
    pairs = terms.select("canonical_term", "match_pattern")
    n = pairs.count()
    slices = max(1, math.ceil(n / MAX_BROADCAST_TERMS))
    bucket = F.pmod(F.xxhash64("canonical_term"), F.lit(slices))
    out = []
    for i in range(slices):
        piece = pairs if slices == 1 else pairs.where(bucket == i)
        rows = [(t, p, required_literals(p)) for t, p in piece.collect()]
        out.append(
            terms.sparkSession.createDataFrame(
                rows, "canonical_term string, match_pattern string, _needles array<string>"
            )
        )
    return out


def term_condition(text: Column, pattern: Column, needles: Column) -> Column:
    """``text rlike pattern``, tried only when one of the pattern's required
    literals occurs in the text (a plain substring search)."""
    present = F.exists(needles, lambda lit: F.contains(text, lit))
    return (needles.isNull() | present) & F.rlike(text, pattern)


def match_terms(
    postings: DataFrame,
    terms: DataFrame,
    keep: list[str] | None = None,
    title: str = "title",
    description: str = "description",
    keep_unmatched: bool = False,
) -> DataFrame:
    """Long-form technology tagging: one row per posting and matching term.

    The searched text is the lower-cased title, a space and the description
    (null when either is null, so such postings match nothing).  Each term's
    ``match_pattern`` is a Java regular expression found anywhere in the text.
    The dictionary is broadcast (its size is checked first); the postings side
    is never shuffled for the join, and its partitioning carries through.
    Each pattern is only run on texts containing one of its required literals.
    With ``keep_unmatched`` every posting also appears once with a null term
    (a left outer join), so per-posting totals need no second pass.
    """
    keep = keep if keep is not None else KEY
    text = postings.select(*keep, rules.match_text(title, description).alias("_text"))
    if not keep_unmatched:
        text = text.where(F.col("_text").isNotNull())
    how = "left" if keep_unmatched else "inner"
    parts = [
        text.join(
            F.broadcast(piece), term_condition(F.col("_text"), F.col("match_pattern"), F.col("_needles")), how
        ).select(*keep, "canonical_term")
        for piece in _term_slices(terms)
    ]
    matched = parts[0]
    for p in parts[1:]:
        matched = matched.unionByName(p)
    return matched


def posting_terms(silver: DataFrame, terms: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (posting, term) matches of cleaned postings, with scraped_date
    and any ``carry`` columns of the posting."""
    keep = [*KEY, "scraped_date", *carry]
    return match_terms(silver, terms, keep=keep).dropDuplicates([*keep, "canonical_term"])


def collect_terms(matches: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Sorted distinct term array and its size per posting (empty when the
    posting's only row has a null term)."""
    keys = keys or ["external_job_id", "source_platform", "scraped_date"]
    return matches.groupBy(*keys).agg(
        F.array_sort(F.collect_set("canonical_term")).alias("mentioned_technologies")
    ).withColumn("technology_mention_count", F.size("mentioned_technologies").cast("int"))


def posting_technologies(silver: DataFrame, terms: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per cleaned posting, the sorted technologies it mentions; postings that
    mention nothing are absent.

    ``carry`` adds columns of the cleaned posting (title, employer, category,
    dates) to each row.  They depend only on the posting key, so grouping by
    them keeps the key's partitioning, and reports need no join back to the
    cleaned table -- which would otherwise rebuild it a second time.
    """
    keys = [*KEY, "scraped_date", *carry]
    tagged = collect_terms(posting_terms(silver, terms, carry), keys)
    return tagged.select(*TECHNOLOGY_COLUMNS, *carry)


def all_posting_technologies(silver: DataFrame, terms: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Like :func:`posting_technologies`, but every cleaned posting is present,
    with an empty array when it mentions nothing."""
    keys = [*KEY, "scraped_date", *carry]
    matches = match_terms(silver, terms, keep=keys, keep_unmatched=True)
    return collect_terms(matches, keys).select(*TECHNOLOGY_COLUMNS, *carry)


def posting_trends(silver: DataFrame) -> DataFrame:
    """Monthly posting counts per employer (exact spelling) and role category
    by publication month; undated postings are left out."""
    return (
        silver.where(F.col("posted_date").isNotNull())
        .groupBy("employer", rules.month_start("posted_date").alias("posted_month"), "job_category")
        .agg(F.count(F.lit(1)).alias("posting_count"))
        .select(*TREND_COLUMNS)
    )


__all__ = [
    "all_posting_technologies",
    "EVALUATION_COLUMNS",
    "SILVER_COLUMNS",
    "TECHNOLOGY_COLUMNS",
    "TREND_COLUMNS",
    "collect_terms",
    "evaluation_feed",
    "match_terms",
    "posting_technologies",
    "posting_terms",
    "posting_trends",
    "postings_with_salary",
    "salary_pattern_hits",
]
