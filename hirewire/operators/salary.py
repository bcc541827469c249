"""Numeric reading of raw pay-range snippets.

The snippet found in a description (see :mod:`hirewire.functions.rules`) is
turned into lower and upper amounts, an ISO currency code and a pay period.
Everything is a Spark expression: amounts are taken with ``regexp_extract_all``
and normalised with array functions, so parsing stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewire.operators.postings import KEY

# Currency tokens of the pay-range patterns and their ISO codes.
CURRENCY_CODES = {
    "DKK": "DKK",
    "USD": "USD",
    "EUR": "EUR",
    "NOK": "NOK",
    "SEK": "SEK",
    "GBP": "GBP",
    "$": "USD",
    "€": "EUR",
    "£": "GBP",
}

# Words near a snippet that state the pay period (English and Scandinavian).
PERIOD_PATTERNS = [
    ("hour", r"(?i)(per hour|an hour|/\s?h(ou)?r|hourly|pr\.? time|i timen|/\s?time|timeløn|timlön|per timme)"),
    ("month", r"(?i)(per month|a month|/\s?m(on)?th|/\s?md|monthly|pr\.? md|pr\.? måned|om måneden|månedsløn|månadslön|i måneden|per månad|/\s?mån|månedlig|månatlig)"),
    ("year", r"(?i)(per year|a year|per annum|\bp\.a\.|/\s?y(ea)?r|annual|yearly|pr\.? år|om året|årsløn|årslön|per år|årlig)"),
]

# Where a sentence ends: before a capital letter, so that "pr. md" stays whole, or at a line break.
SENTENCE_END = r"(?<=[.!?])\s+(?=\p{Lu})|[\r\n]+"

_AMOUNT = r"(\d[\d.,]*)\s?([Kk]?)"


def _number(text: Column) -> Column:
    """A written amount as a double.

    With both ``.`` and ``,`` present the later one is the decimal mark
    (``1.392.000,00``, ``1,392,000.00``); a lone separator before groups of
    three digits is a thousands separator (``57,000``, ``1.234.567``);
    otherwise a lone ``.`` or ``,`` is a decimal mark.
    """
    t = F.regexp_replace(text, r"[.,]+$", "")
    rev = F.reverse(t)
    both = t.contains(".") & t.contains(",")
    dot_decimal = F.instr(rev, ".") < F.instr(rev, ",")
    grouped = t.rlike(r"^\d{1,3}([.,]\d{3})+$")
    value = (
        F.when(both & dot_decimal, F.regexp_replace(t, ",", ""))
        .when(both, F.regexp_replace(F.regexp_replace(t, r"\.", ""), ",", "."))
        .when(grouped, F.regexp_replace(t, r"[.,]", ""))
        .otherwise(F.regexp_replace(t, ",", "."))
    )
    return value.try_cast("double")


def _amounts(snippet: Column) -> Column:
    """Amounts of a snippet.

    A ``k`` multiplies only an ungrouped amount below 1000 (``50K``), since a ``k``
    after ``57,000`` starts the next word.  It also holds for a smaller amount
    right before it that has none (``50-80K``).
    """
    digits = F.regexp_extract_all(snippet, F.lit(_AMOUNT), 1)
    ks = F.regexp_extract_all(snippet, F.lit(_AMOUNT), 2)

    def scale(d: Column, i: Column) -> Column:
        n, upper = _number(d), _number(F.get(digits, i + 1))
        shared = (F.lower(F.get(ks, i + 1)) == "k") & (upper < 1000) & (n < upper)
        return F.when((n < 1000) & ((F.lower(F.get(ks, i)) == "k") | F.coalesce(shared, F.lit(False))), n * 1000.0).otherwise(n)

    return F.transform(digits, scale)


def _currency(snippet: Column) -> Column:
    token = F.regexp_extract(snippet, r"(DKK|USD|EUR|NOK|SEK|GBP|\$|€|£)", 1)
    mapping = F.create_map(*[F.lit(x) for pair in CURRENCY_CODES.items() for x in pair])
    return F.try_element_at(mapping, token)


def _period(description: Column, snippet: Column) -> Column:
    """The pay period stated in the snippet's sentence, behind the snippet or else before it."""
    start = F.position(snippet, description)
    after = F.get(F.split(F.substring(description, start + F.length(snippet), F.length(description)), SENTENCE_END, 2), F.lit(0))
    before = F.element_at(F.split(F.substring(description, F.lit(1), start - 1), SENTENCE_END, -1), -1)
    expr = None
    for period, pattern in PERIOD_PATTERNS:
        hit = after.rlike(pattern)
        expr = F.when(hit, F.lit(period)) if expr is None else expr.when(hit, F.lit(period))
    for period, pattern in PERIOD_PATTERNS:
        expr = expr.when(before.rlike(pattern), F.lit(period))
    return expr


def parse_salary_amounts(salary_postings: DataFrame) -> DataFrame:
    """Lower and upper amount, currency and period of each pay-range snippet.

    ``period`` is null when no period word is found next to the snippet.
    Amounts are in the stated currency, with ``k`` read as thousands.
    """
    snippet = F.col("salary_range_raw")
    parsed = salary_postings.select(
        *KEY,
        "salary_range_raw",
        _amounts(snippet).alias("_amounts"),
        _currency(snippet).alias("currency"),
        _period(F.col("description"), snippet).alias("period"),
    )
    return parsed.select(
        *KEY,
        "salary_range_raw",
        F.array_min("_amounts").alias("salary_min"),
        F.array_max("_amounts").alias("salary_max"),
        "currency",
        "period",
    )


def ranges_by_category(amounts: DataFrame, silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median lower and upper pay per role category, currency and period.

    Medians come from Spark's bounded-memory percentile sketch, so a large
    category never holds all its amounts in one task.
    """
    joined = amounts.join(silver.select(*KEY, "job_category"), KEY)
    return joined.groupBy("job_category", "currency", "period").agg(
        F.count(F.lit(1)).alias("postings"),
        F.percentile_approx("salary_min", 0.5, accuracy).alias("median_min"),
        F.percentile_approx("salary_max", 0.5, accuracy).alias("median_max"),
    )
