"""Incremental maintenance of the cleaned table and the technology mart.

State is the winning capture of every key seen so far (relevant or not), so
a later batch is judged against the true current winner.  Merging a batch:

1. take the batch's own winners per key;
2. re-decide only the touched keys, from their stored winner and the batch;
3. keys whose winner changed are upserted into the state, re-enriched and
   upserted into (or deleted from) the cleaned table and re-tagged for the
   technology mart.

Re-merging a batch finds no changed winner, so it is a no-op.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirewire.operators import marts, postings
from hirewire.operators.postings import CONFORMED_COLUMNS, KEY
from hirewire.session import ensure_checkpoint_dir

STATE_COLUMNS = [*CONFORMED_COLUMNS, "record_id"]


@dataclass
class Maintained:
    """The maintained tables after a merge."""

    state: DataFrame
    silver: DataFrame
    technologies: DataFrame | None
    changed: DataFrame


def changed_winners(state: DataFrame, batch_conformed: DataFrame) -> DataFrame:
    """New winning captures of keys whose winner the batch changes.

    A stored capture wins against an equal one of the batch, so what the batch
    repeats changes nothing.
    """
    batch_winners = postings.latest_captures(batch_conformed)
    touched = state.join(batch_winners.select(*KEY), KEY, "left_semi")
    candidates = touched.withColumn("_stored", F.lit(True)).unionByName(batch_winners.withColumn("_stored", F.lit(False)))
    newest = Window.partitionBy(*KEY).orderBy(*postings.capture_order(), F.col("_stored").desc())
    winners = candidates.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1")
    return winners.where(~F.col("_stored")).select(*STATE_COLUMNS)


def upsert(table: DataFrame, replaced_keys: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of ``table`` whose key is not replaced, plus the new ``rows``."""
    return table.join(replaced_keys, KEY, "left_anti").unionByName(rows).select(*table.columns)


def merge_batch(
    state: DataFrame,
    silver: DataFrame,
    batch_conformed: DataFrame,
    technologies: DataFrame | None = None,
    terms: DataFrame | None = None,
) -> Maintained:
    """Merge one batch of conformed captures into the maintained tables.

    The changed winners are checkpointed, as every table is written from them.
    """
    ensure_checkpoint_dir(state.sparkSession)
    changed = changed_winners(state, batch_conformed).checkpoint()
    keys = changed.select(*KEY)
    kept = postings.keep_relevant(postings.enrich(changed.select(*CONFORMED_COLUMNS)))
    new_tech = None
    if technologies is not None and terms is not None:
        new_tech = upsert(technologies, keys, marts.posting_technologies(kept, terms))
    return Maintained(
        state=upsert(state, keys, changed),
        silver=upsert(silver, keys, kept),
        technologies=new_tech,
        changed=changed,
    )


def empty_like(df: DataFrame) -> DataFrame:
    return df.limit(0)
