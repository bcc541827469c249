"""Refreshes that readers never see half done.

Each refresh writes all tables into a folder of its own, ``refreshes/v=<n>``, and
a marker file completes it.  Readers open the newest completed refresh, so all
tables change at once for them.  What they have opened stays as it was, since
nothing is overwritten; a refresh that breaks off stays invisible, and the next
one takes a new folder.  Folders of former refreshes are for the storage's own
expiry rule to remove, once no reader can hold them any more.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirewire.plans import versions
from hirewire.plans.cleaning import raw_postings
from hirewire.plans.incremental import DEFAULT_SPLIT
from hirewire.plans.marts import tech_terms
from hirewire.plans.refresh import MART_NAMES, rebuild
from hirewire.session import new_work_dir
from hirewire.sources.landing import list_folders

PATHS = {"silver": "silver", **{name: f"marts/{name}" for name in MART_NAMES}}


def refresh_tables(
    spark: SparkSession, raw: DataFrame, terms: DataFrame, warehouse: str, on_written: Callable[[str], None] = lambda name: None
) -> int:
    """Rebuild the cleaned table and the marts, make them visible together and return the refresh's number."""
    root = f"{warehouse}/refreshes"
    started = [int(name[2:]) for name in list_folders(spark, root) if name.startswith("v=")]
    number = max(started, default=0) + 1
    rebuild(spark, raw, terms, f"{root}/v={number}", on_written=on_written)
    versions.mark_written(spark, f"{root}/v={number}")
    return number


def open_tables(spark: SparkSession, warehouse: str) -> tuple[int, dict[str, DataFrame]]:
    """Number and tables of the newest completed refresh."""
    root = f"{warehouse}/refreshes"
    completed = versions.committed_versions(spark, root)
    if not completed:
        raise FileNotFoundError(f"no refresh has been completed below {root}")
    return completed[-1], {name: spark.read.parquet(f"{root}/v={completed[-1]}/{path}") for name, path in PATHS.items()}


class BrokenOff(Exception):
    """Ends a refresh before it is complete."""


def refresh_under_readers(spark: SparkSession, root: str, split: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """Which refresh, and how many rows of each table, readers get who open them around three refreshes.

    The first refresh covers the captures uploaded before ``split``, the second
    breaks off after two tables, and the third is completed.
    """
    warehouse = new_work_dir(spark, "refresh_under_readers")
    raw, terms = raw_postings(spark, root), tech_terms(spark, root)
    readers: dict[str, tuple[int, dict[str, DataFrame]]] = {}

    def break_off(name: str) -> None:
        if name == "evaluation":
            raise BrokenOff

    def read_meanwhile(name: str) -> None:
        if name == "evaluation":
            readers["during"] = open_tables(spark, warehouse)

    refresh_tables(spark, raw.where(F.col("file_modification_time") < F.lit(split.isoformat()).cast("timestamp")), terms, warehouse)
    readers["before"] = open_tables(spark, warehouse)
    try:
        refresh_tables(spark, raw, terms, warehouse, break_off)
    except BrokenOff:
        readers["broken"] = open_tables(spark, warehouse)
    refresh_tables(spark, raw, terms, warehouse, read_meanwhile)
    readers["after"] = open_tables(spark, warehouse)
    rows = [(reader, name, number, df.count()) for reader, (number, tables) in readers.items() for name, df in tables.items()]
    return spark.createDataFrame(rows, "reader string, dataset string, refresh int, rows long")
