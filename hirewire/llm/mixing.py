"""Mixing of sources to target weights by entropy balancing.

Each source has a target number of words.  Among all document rates that give
the source its target and repeat no document more than ``cap`` times, the chosen
ones differ least, in relative entropy, from taking every document once.  They
are the exponential tilt ``min(cap, exp(dual * size))`` with one dual for each
source, found by Newton's method: every step sums the rates of all documents on
the cluster.  The steps run over counts of equally long documents of a source,
which give the same sums as the documents themselves.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirewire.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
GROUP_ROWS = 1000
MAX_STEPS = 100


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, cap: float = 2.0) -> DataFrame:
    """Words to take from each source.

    Sources in code-point order (null last) take the ``weights`` in turn.  They
    share ``share`` times all words by weight; a source's target stops at ``cap``
    times its words, and the others share the excess by weight.  Returns
    ``source_no`` (position, from 0), ``source``, ``n_docs``, ``source_size``,
    ``smallest`` (its least size above 0) and ``target``.
    """
    sources = sized.groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum("size").alias("source_size"), F.min(F.when(F.col("size") > 0, F.col("size"))).alias("smallest")
    )
    # These windows hold one row for each source.
    numbered = sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1).withColumn(
        "weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    )
    everything, by_room = Window.partitionBy(), Window.orderBy("room", "source_no")
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    )
    return (
        numbered.withColumn("most", cap * F.col("source_size"))
        .withColumn("room", F.col("most") / F.col("weight"))
        .withColumn("level", level)
        # The first source with room to spare at its level sets the level for all that follow.
        .withColumn("level", F.min(F.when(F.col("level") < F.col("room"), F.struct("room", "source_no", "level"))).over(everything)["level"])
        .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
        .select("source_no", "source", "n_docs", "source_size", "smallest", "target")
    )


def _rate(dual: Column, size: Column, cap: float) -> Column:
    return F.exp(F.least(dual * size, F.lit(math.log(cap))))


def _exact_sum(x: Column) -> Column:
    """A sum of decimals, which doesn't depend on the order of the rows, so that reruns agree."""
    return F.sum(x.cast("decimal(38,6)")).cast("double")


def balance(cells: DataFrame, targets: DataFrame, cap: float = 2.0, tolerance: float = 1e-6) -> DataFrame:
    """Duals by Newton's method on the logarithm of each source's expected words.

    ``cells`` holds ``source_no``, ``size`` and ``n`` (documents of that size).
    Each source keeps an interval that holds its dual; a step that leaves it
    becomes the interval's middle, so every source converges.  Returns
    ``source_no`` and ``dual``; sources at their cap or without words have none.
    """
    duals = targets.filter((F.col("source_size") > 0) & (F.col("target") < cap * F.col("source_size") * (1 - 1e-9))).select(
        "source_no",
        "target",
        F.lit(0.0).alias("dual"),
        F.least(F.lit(0.0), F.log(F.col("target") / F.col("source_size")) / F.col("smallest")).alias("low"),
        (F.lit(math.log(cap)) / F.col("smallest")).alias("high"),
        F.lit(False).alias("done"),
    )
    for _ in range(MAX_STEPS):
        duals = duals.checkpoint()  # each step would otherwise repeat all steps before it
        if not duals.filter("not done").limit(1).count():
            return duals.select("source_no", "dual")
        rate = _rate(F.col("dual"), F.col("size"), cap)
        free = F.when(F.col("dual") * F.col("size") < math.log(cap), F.col("n") * F.col("size") * F.col("size") * rate)
        sums = (
            cells.join(duals, "source_no")
            .groupBy("source_no", "target", "dual", "low", "high")
            .agg(_exact_sum(F.col("n") * F.col("size") * rate).alias("words"), _exact_sum(free).alias("slope"))
            .withColumn("gap", F.log(F.col("words") / F.col("target")))
            .withColumn("low", F.when(F.col("gap") < 0, F.col("dual")).otherwise(F.col("low")))
            .withColumn("high", F.when(F.col("gap") > 0, F.col("dual")).otherwise(F.col("high")))
            .withColumn("step", F.col("dual") - F.try_divide(F.col("gap") * F.col("words"), F.col("slope")))
        )
        done = F.abs("gap") <= tolerance
        inside = (F.col("step") > F.col("low")) & (F.col("step") < F.col("high"))
        duals = sums.select(
            "source_no",
            "target",
            F.when(done, F.col("dual")).when(inside, F.col("step")).otherwise((F.col("low") + F.col("high")) / 2).alias("dual"),
            "low",
            "high",
            done.alias("done"),
        )
    raise RuntimeError(f"the duals have not converged in {MAX_STEPS} steps")


def mix_sources(sized: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, cap: int = 2) -> DataFrame:
    """How many copies of each document the mix takes.

    ``sized`` needs ``doc_id``, ``source`` and ``size`` (words); further columns
    are carried along.  Adds ``source_size``, ``target`` (of the source), ``rate``
    and ``copies`` (0 to ``cap``).  Pass a frame that is cheap to read repeatedly.

    Rates become whole copies from the largest document to the smallest, each
    taking over the words that rounding has left so far, so a source's words end
    close to its target.  This runs in groups of about ``GROUP_ROWS`` documents of
    one source, chosen by a hash of ``doc_id``, ``size`` and ``row_no``, if there is
    one: a large source has many groups, spread over many tasks.  A group is one
    row, so carry no texts along.  ``row_no`` tells rows without ``doc_id`` apart.

    * A null source is a source of its own.
    * Documents without words are taken once and add nothing.
    * Rows that repeat a ``doc_id`` are documents of their own; reruns give equal rows the same copies.
    * An empty table gives an empty one.
    """
    ensure_checkpoint_dir(sized.sparkSession)
    targets = source_targets(sized, weights, share, cap).checkpoint()
    numbers = targets.select("source_no", F.col("source").alias("name"))
    cells = (
        sized.groupBy("source", "size").agg(F.count("*").alias("n")).join(numbers, F.col("source").eqNullSafe(F.col("name"))).select("source_no", "size", "n")
    ).checkpoint()
    rates = targets.withColumnRenamed("source", "name").drop("smallest").join(balance(cells, targets, cap), "source_no", "left")
    dealt_by = [c for c in ("doc_id", "size", "row_no") if c in sized.columns]
    full = F.when(F.col("size") > 0, F.lit(float(cap))).otherwise(F.lit(1.0))
    rated = (
        sized.join(rates, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("rate", F.coalesce(_rate(F.col("dual"), F.col("size"), cap), full))
        .withColumn("part", F.pmod(F.xxhash64(*dealt_by), F.ceil(F.col("n_docs") / GROUP_ROWS)))
    )
    groups = (
        rated.withColumn("row", F.struct((-F.col("size")).alias("order"), F.xxhash64("doc_id"), "rate", *sized.columns))
        .groupBy("source_no", "part", "source_size", "target")
        .agg(F.array_sort(F.collect_list("row")).alias("rows"))
        .withColumn("copies", _whole_copies(F.col("rows"), cap))
    )
    return groups.select("source_size", "target", "copies", F.posexplode("rows").alias("at", "row")).select(
        *(F.col(f"row.`{c}`") for c in sized.columns), "source_size", "target", "row.rate", F.element_at("copies", F.col("at") + 1).alias("copies")
    )


def _whole_copies(rows: Column, cap: int) -> Column:
    """Copies of each row: what rounding has left over so far goes to the next, smaller document."""

    def take(state: Column, row: Column) -> Column:
        due = state["due"] + row["rate"] * row["size"]
        copies = F.when(row["size"] == 0, 1).otherwise(F.greatest(F.lit(0), F.least(F.lit(cap), F.round(due / row["size"]).cast("int"))))
        return F.struct((due - copies * row["size"]).alias("due"), F.concat(state["copies"], F.array(copies)).alias("copies"))

    start = F.struct(F.lit(0.0).alias("due"), F.array().cast("array<int>").alias("copies"))
    return F.aggregate(rows, start, take, lambda state: state["copies"])
