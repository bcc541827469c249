"""Row-level rules as Spark Column expressions.

Every rule here is a pure ``Column -> Column`` function built from
``pyspark.sql.functions`` so it stays inside whole-stage codegen and can be
reused by batch jobs, stream jobs and audits alike.  Regular expressions are
Java regular expressions (Spark's ``rlike``/``regexp_*`` dialect): ``\\b``
treats letters such as ``ø`` as word characters and ``\\s`` does not match a
no-break space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Role categories assigned from the lower-cased title.  The first pattern that
# is found anywhere in the title decides; titles matching none are "other".
TITLE_RULES: list[tuple[str, str]] = [
    ("data_engineer", r"\bdata\s*(&|and)?\s*analytics engineer\b"),
    ("data_engineer", r"\bdata engineer\b"),
    ("data_engineer", r"\banalytics engineer\b"),
    ("ai_engineer", r"\b(ai|ml|machine learning)\s*engineer\b"),
    ("data_scientist", r"\bdata scientist\b"),
    ("data_scientist", r"data science"),
    ("business_intelligence", r"business intelligence"),
    ("business_intelligence", r"\bbi\b"),
    ("data_analyst", r"\bdata analyst\b"),
]
OTHER_CATEGORY = "other"

# The six accepted role categories, in rule order, then the fallback.
JOB_CATEGORIES: list[str] = [
    "data_engineer",
    "ai_engineer",
    "data_scientist",
    "business_intelligence",
    "data_analyst",
    "other",
]

# An "other" title is still kept when it names data and is not a manager role
# of the product/project/program kind.
DATA_WORD_PATTERN = r"\bdata\b"
MANAGER_PATTERN = r"\b(product|project|program)\s+manager\b"

# Publication dates look like "27 August 2026": day, full English month name,
# four-digit year, single spaces.
POSTED_DATE_SHAPE = r"^[0-9]{1,2} [A-Za-z]+ [0-9]{4}$"
POSTED_DATE_FORMAT = "d MMMM yyyy"

# The capture date is the first yyyy-MM-dd found in the landed file's path.
SNAPSHOT_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})"

# Origin board cleanup: bracketed parts (with the blanks before them) and a
# leading "www." are removed; the bracket text is the capture method.
ORIGIN_BRACKETS_PATTERN = r"\s*\([^)]*\)"
ORIGIN_WWW_PATTERN = r"^www\."
CAPTURE_METHOD_PATTERN = r"\(([^)]+)\)"

# Language guess: letters that mark Danish text (å is shared with Swedish and
# is deliberately left out) and the count from which a text is Danish.
DANISH_LETTERS_PATTERN = "[æøÆØ]"
DANISH_THRESHOLD = 10
LANGUAGES = ["danish", "english"]

# Pay-range snippets, searched case-sensitively in the description.
SALARY_CURRENCY = r"(DKK|USD|EUR|NOK|SEK|GBP|\$|€|£)"
SALARY_AMOUNT = r"\d[\d.,]*\s?[Kk]?"
SALARY_SEPARATOR = r"\s*(-{1,3}|–|—|to)\s*"
SALARY_LEADING = SALARY_CURRENCY + r"\s?" + SALARY_AMOUNT + SALARY_SEPARATOR + SALARY_CURRENCY + r"?\s?" + SALARY_AMOUNT
SALARY_TRAILING = SALARY_AMOUNT + SALARY_SEPARATOR + SALARY_AMOUNT + r"\s?" + SALARY_CURRENCY
SALARY_PER_NUMBER = (
    SALARY_AMOUNT + r"\s?" + SALARY_CURRENCY + SALARY_SEPARATOR + SALARY_AMOUNT + r"\s?" + SALARY_CURRENCY
)
# Patterns in rank order: an earlier pattern wins even when a later one
# matches further left.
SALARY_PATTERNS: list[tuple[str, str]] = [
    ("leading", SALARY_LEADING),
    ("trailing", SALARY_TRAILING),
    ("per_number", SALARY_PER_NUMBER),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def posted_date(text: Column | str) -> Column:
    """Publication date from text such as ``7 March 2026``; null otherwise.

    The month name may be in any case; the day must exist in the month.
    Abbreviations, ISO dates, Danish-only month names, padding or extra
    blanks all give null.
    """
    t = _col(text)
    return F.when(t.rlike(POSTED_DATE_SHAPE), F.try_to_date(t, POSTED_DATE_FORMAT))


def snapshot_date(path: Column | str) -> Column:
    """Capture date: the first ``yyyy-MM-dd`` in the path, null if absent or invalid."""
    found = F.regexp_extract(_col(path), SNAPSHOT_DATE_PATTERN, 1)
    return F.when(found != "", F.try_to_date(found, "yyyy-MM-dd"))


def job_category(title: Column | str, rules: list[tuple[str, str]] | None = None) -> Column:
    """Role category by ordered title rules; ``other`` when none matches or title is null."""
    lowered = F.lower(_col(title))
    expr = None
    for label, pattern in rules or TITLE_RULES:
        cond = lowered.rlike(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHER_CATEGORY))


def is_relevant(title: Column | str, category: Column | str) -> Column:
    """Keep decision: a named category, or an ``other`` title about data that is
    not a product/project/program manager.  A null title is never kept."""
    t = _col(title)
    lowered = F.lower(t)
    data_role = lowered.rlike(DATA_WORD_PATTERN) & ~lowered.rlike(MANAGER_PATTERN)
    return t.isNotNull() & F.coalesce((_col(category) != OTHER_CATEGORY) | data_role, F.lit(False))


def origin_site(raw: Column | str) -> Column:
    """Origin job board: bracketed parts and a leading lower-case ``www.`` removed, then lower-cased."""
    no_brackets = F.regexp_replace(_col(raw), ORIGIN_BRACKETS_PATTERN, "")
    return F.lower(F.regexp_replace(no_brackets, ORIGIN_WWW_PATTERN, ""))


def capture_method(raw: Column | str) -> Column:
    """Text of the first non-empty bracket pair, case kept; null if none."""
    return F.nullif(F.regexp_extract(_col(raw), CAPTURE_METHOD_PATTERN, 1), F.lit(""))


def danish_score(description: Column | str) -> Column:
    """Number of æ, ø, Æ, Ø characters; null for a null description."""
    return F.regexp_count(_col(description), F.lit(DANISH_LETTERS_PATTERN)).cast("int")


def language_guess(description: Column | str, threshold: int = DANISH_THRESHOLD) -> Column:
    """``danish`` from ``threshold`` Danish letters up, else ``english`` (also for null)."""
    return F.when(danish_score(description) >= threshold, F.lit("danish")).otherwise(F.lit("english"))


def salary_match(description: Column | str, pattern: str) -> Column:
    """Leftmost whole match of one pay-range pattern, untrimmed; null if none."""
    return F.regexp_substr(_col(description), F.lit(pattern))


def salary_range(description: Column | str) -> Column:
    """The match of the first pay-range pattern, in rank order, that matches."""
    return F.coalesce(*[salary_match(description, p) for _, p in SALARY_PATTERNS])


def fold_name(name: Column | str) -> Column:
    """Case- and spacing-insensitive form of a name: lower-cased, every run of
    white space (no-break spaces included) collapsed to one space, trimmed."""
    collapsed = F.regexp_replace(F.lower(_col(name)), r"(?U)\s+", " ")
    return F.btrim(collapsed, F.lit(" "))


def match_text(title: Column | str, description: Column | str) -> Column:
    """Text searched for technologies: lower-cased title, a space and description;
    null when either part is null."""
    return F.lower(F.concat(_col(title), F.lit(" "), _col(description)))


def month_start(d: Column | str) -> Column:
    """First day of a date's month at 00:00 UTC as a timestamp, independent of
    the session time zone."""
    return F.timestamp_seconds(F.unix_date(F.trunc(_col(d), "month")).cast("long") * F.lit(86400))
