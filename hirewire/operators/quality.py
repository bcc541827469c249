"""Declarative data checks and the report that gates a refresh.

A check counts failing values; the report has one row per declared check.
All checks of one dataset are computed in a single aggregate pass (uniqueness
needs one grouped pass of its own), and the per-check rows are stacked with
``unionByName`` so the report stays a distributed DataFrame until the caller
decides to act on it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewire.functions import rules

REPORT_COLUMNS = ["dataset", "check_name", "column_name", "failing"]


@dataclass(frozen=True)
class Check:
    """One declared check on a dataset column.

    ``kind`` is ``not_null``, ``unique`` or ``accepted_values``.  ``key`` lists
    the columns a uniqueness check judges (default: the column itself);
    ``values`` lists accepted values.
    """

    dataset: str
    kind: str
    column: str
    key: tuple[str, ...] = ()
    values: tuple[str, ...] = field(default_factory=tuple)


class QualityCheckFailed(RuntimeError):
    """Raised after a report was written when any check has failing values."""


# The declared checks of the cleaned table, the four marts and the dictionary.
DECLARED_CHECKS: list[Check] = [
    Check("silver", "not_null", "external_job_id"),
    Check("silver", "accepted_values", "job_category", values=tuple(rules.JOB_CATEGORIES)),
    Check("silver", "accepted_values", "language_guess", values=tuple(rules.LANGUAGES)),
    Check("evaluation", "not_null", "external_job_id"),
    Check("evaluation", "not_null", "job_category"),
    Check("evaluation", "not_null", "language_guess"),
    Check("evaluation", "unique", "external_job_id", key=("source_platform", "external_job_id")),
    Check("salary", "not_null", "salary_range_raw"),
    Check("technologies", "not_null", "external_job_id"),
    Check("technologies", "not_null", "mentioned_technologies"),
    Check("technologies", "unique", "external_job_id", key=("source_platform", "external_job_id")),
    Check("trends", "not_null", "employer"),
    Check("trends", "not_null", "posted_month"),
    Check("trends", "not_null", "posting_count"),
    Check("dictionary", "not_null", "canonical_term"),
    Check("dictionary", "not_null", "match_pattern"),
    Check("dictionary", "unique", "canonical_term"),
]


def _failing(check: Check) -> Column:
    c = F.col(check.column)
    if check.kind == "not_null":
        return F.count_if(c.isNull())
    if check.kind == "accepted_values":
        return F.count_if(c.isNotNull() & ~c.isin(list(check.values)))
    raise ValueError(f"not a row-level check: {check.kind}")


def _row(check: Check, failing: Column) -> list[Column]:
    return [
        F.lit(check.dataset).alias("dataset"),
        F.lit(check.kind).alias("check_name"),
        F.lit(check.column).alias("column_name"),
        failing.cast("long").alias("failing"),
    ]


def duplicated_values(df: DataFrame, key: list[str]) -> DataFrame:
    """Distinct non-null key values that occur more than once."""
    present = F.lit(True)
    for k in key:
        present = present & F.col(k).isNotNull()
    return df.where(present).groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)


def run_checks(datasets: dict[str, DataFrame], checks: list[Check] | None = None) -> DataFrame:
    """Report of failing counts, one row per check, in declaration order."""
    checks = checks if checks is not None else DECLARED_CHECKS
    parts: list[DataFrame] = []
    order = {id(c): i for i, c in enumerate(checks)}
    by_dataset: dict[str, list[Check]] = {}
    for c in checks:
        if c.kind != "unique":
            by_dataset.setdefault(c.dataset, []).append(c)
    for name, row_checks in by_dataset.items():
        # One row of counts turned into one row per check, so that the dataset is scanned once.
        counts = datasets[name].agg(*[_failing(c).alias(f"_c{order[id(c)]}") for c in row_checks])
        rows = [F.struct(*_row(c, F.col(f"_c{order[id(c)]}")), F.lit(order[id(c)]).alias("_order")) for c in row_checks]
        parts.append(counts.select(F.inline(F.array(*rows))))
    for c in checks:
        if c.kind == "unique":
            dup = duplicated_values(datasets[c.dataset], list(c.key or (c.column,)))
            parts.append(dup.agg(*_row(c, F.count(F.lit(1))), F.lit(order[id(c)]).alias("_order")))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.orderBy("_order").drop("_order")


def failed(report: DataFrame) -> bool:
    """Whether any check of a report has failing values (one small aggregate)."""
    return bool(report.where(F.col("failing") > 0).limit(1).count())
