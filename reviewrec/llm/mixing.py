"""Mixing sources to target weights, with a curriculum that changes over time.

Every source has a weight that may change while training runs.  The integral
of that schedule says how many words the source has contributed by any point
of the training.  The source's documents are lined up in a seeded order; the
place in the line where a document starts is a cumulative word count, and
inverting the integral at that count gives the moment in the training, from 0
to 1, when the document is due.  Sorting by it gives the training order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.random import DEFAULT_SEED, DRAW_SPAN, draw
from ..operators.ranking import index_in_order
from .common import stored

# Documents per block when cumulative word counts are formed: blocks are
# summed first, so that no task has to walk through a whole source.
BLOCK_ROWS = 500
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Words between white space (tab to carriage return, and space)."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("bigint")


def default_schedule(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, 2, ... by source name, nulls last.

    Light sources fade out over the training, heavy ones grow, and each
    source's mean weight stays the stated one.
    """
    ranked = index_in_order(sources, [F.col("source").asc_nulls_last()], "rank")
    weight = (F.col("rank") % 3 + 1).cast("double")
    return ranked.select("source", "source_size", (weight * (4 - weight) / 2).alias("first"), (weight * weight / 2).alias("last"))


def source_targets(weighted: DataFrame, repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``: the words that each source contributes to the mix.

    The targets add up to all words and follow the mean weights, but stop at
    ``repeats`` times the source's size; what is over is shared again by
    weight among the others until no target is too large.
    """
    weighted = stored(weighted.withColumn("weight", (F.col("first") + F.col("last")) / 2))
    room = F.col("source_size") * float(repeats)
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, None
    while True:
        # Sources that are full at this level leave their excess to the rest.
        is_full = F.col("weight") * level > room
        row = weighted.agg(
            F.coalesce(F.sum(F.when(is_full, room)), F.lit(0.0)).alias("fixed"),
            F.coalesce(F.sum(F.when(~is_full, F.col("weight"))), F.lit(0.0)).alias("open"),
            F.count_if(is_full).alias("full"),
        ).first()
        if row["full"] == full or not row["open"]:
            break
        full, level = row["full"], (total - row["fixed"]) / row["open"]
    return weighted.withColumn("target", F.least(F.col("weight") * F.lit(level), room))


def mix(
    docs: DataFrame, schedule=default_schedule, repeats: int = MAX_REPEATS, seed: int = DEFAULT_SEED, key: str = "doc_id"
) -> DataFrame:
    """Decide how often and when each document is trained on.

    ``schedule`` turns a table of sources (source, source_size in words) into
    one with the columns ``first`` and ``last`` added: the source's weight at
    the start and the end of the training; it changes evenly between them.

    Returns one row per document, sorted by its first position: doc_id,
    source, size, source_size, target (of its source), copies (0 to
    ``repeats``), taken (copies times size) and positions, an array with the
    moment of each copy.  Unused documents come last.  A null source is a
    source of its own; empty and null texts have size 0 and are never taken.
    Documents are only taken whole: what the line leaves of a target is filled
    with documents that fit, and one that overshoots is added at the end if
    that comes nearer to the target.  Reruns give the same mix.

    Rows without a doc_id and rows that repeat one are documents like all
    others.  ``key`` names a column that tells them apart; it is returned too.
    """
    carried = [key] if key != "doc_id" else []
    rows = stored(docs.select("doc_id", *carried, "source", word_count(F.col("text")).alias("size")).withColumn("row", F.monotonically_increasing_id()))
    blocks = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    order = draw("mix", seed, "doc_id")
    rows = rows.withColumn("order", order).withColumn("block", _block(order, blocks))
    block_sizes = rows.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    sources = block_sizes.groupBy("source").agg(F.sum("block_size").alias("source_size"))
    plan = stored(source_targets(schedule(sources), repeats))

    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = block_sizes.withColumn("block_start", F.coalesce(F.sum("block_size").over(earlier), F.lit(0)))
    starts = starts.join(plan.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s", "block_size")
    before = Window.partitionBy("source", "block").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        rows.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .alias("d")
        .join(starts.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source")) & (F.col("d.block") == F.col("b.block")))
        .select("row", "doc_id", *carried, "d.source", "size", "source_size", "target", "first", "last", "order", "d.block",
                (F.col("start") + F.col("block_start")).alias("start"))
    )
    # Copy k of a document ends at k source sizes plus its own end.
    passes = F.floor((F.col("target") - F.col("start") - F.col("size")) / F.col("source_size")) + 1
    copies = F.when(F.col("size") == 0, 0).otherwise(F.greatest(F.lit(0), F.least(F.lit(repeats), passes))).cast("int")
    placed = stored(placed.withColumn("copies", copies))

    further = _fill(placed, repeats)
    chosen = placed.join(further, "row", "left").withColumn(
        "starts",
        F.concat(
            F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda copy: copy * F.col("source_size") + F.col("start")))
            .otherwise(F.array().cast("array<bigint>")),
            F.coalesce("further", F.array().cast("array<bigint>")),
        ),
    ).withColumn("copies", F.size("starts"))

    return (
        chosen.select(
            "doc_id", *carried, "source", "size", "source_size", "target", "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
            F.transform("starts", _moment).alias("positions"),
        )
        .repartitionByRange(F.coalesce(F.get("positions", F.lit(0)), F.lit(2.0)), F.col("doc_id"))
        .sortWithinPartitions(F.coalesce(F.get("positions", F.lit(0)), F.lit(2.0)), F.col("doc_id"))
    )


def apply_mix(docs: DataFrame, mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents, with all their columns, in training order and as often as the mix takes them.

    ``key`` is the column that tells the rows apart, as in ``mix``; rows without a key are left out.
    """
    turns = mixed.select(F.col(key).alias("_key"), F.explode("positions").alias("_position"))
    return (
        docs.join(turns, F.col(key) == F.col("_key"))
        .select(*(docs[c] for c in docs.columns), "_position")
        .repartitionByRange("_position")
        .sortWithinPartitions("_position")
        .drop("_position")
    )


def _block(order: Column, blocks: int) -> Column:
    """Which of ``blocks`` equal ranges of draws a draw is in."""
    # The share comes first: a whole draw times the number of blocks would not fit in 64 bits from 2,048 blocks on.
    return F.floor(order / F.lit(DRAW_SPAN) * F.lit(blocks)).cast("bigint")


def _fill(placed: DataFrame, repeats: int) -> DataFrame:
    """Further copies that fill what the whole passes leave of each target: row and ``further``, their starts.

    Which sizes fill a source's gap is decided from a table of how many copies
    of each size are still free, from the largest that fits down.  In the end
    the smallest free document is added if that comes nearer to the target.
    Of the documents of a size, those with fewer copies come first.
    """
    same = F.col("source").eqNullSafe(F.col("s"))
    gaps = placed.groupBy(F.col("source").alias("s")).agg(
        F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("filled")
    )
    free = placed.filter((F.col("size") > 0) & (F.col("copies") < repeats))
    sizes = (
        free.groupBy("source", "size").agg(F.sum(repeats - F.col("copies")).alias("free"))
        .join(gaps, same).filter(F.col("size") < 2 * (F.col("target") - F.col("filled")))
        .groupBy("source").agg(
            F.first(F.col("target") - F.col("filled")).alias("gap"), F.first("filled").alias("filled"),
            F.sort_array(F.collect_list(F.struct("size", "free")), asc=False).alias("sizes"),
        )
    )

    def take(state: Column, entry: Column) -> Column:
        count = F.least(F.floor(state["gap"] / entry["size"]), entry["free"])
        pick = F.array(F.struct(entry["size"].alias("size"), count.alias("count"), state["gap"].alias("gap")))
        return F.struct(
            (state["gap"] - count * entry["size"]).alias("gap"),
            F.when(count < entry["free"], entry["size"]).otherwise(state["least"]).alias("least"),
            F.when(count > 0, F.concat(state["picks"], pick)).otherwise(state["picks"]).alias("picks"),
        )

    none = F.array().cast("array<struct<size:bigint,count:bigint,gap:double>>")
    start = F.struct(F.col("gap").cast("double").alias("gap"), F.lit(None).cast("bigint").alias("least"), none.alias("picks"))
    last = F.array(F.struct(F.col("end.least").alias("size"), F.lit(1).cast("bigint").alias("count"), F.col("end.gap").alias("gap")))
    picks = stored(
        sizes.select("source", "gap", "filled", F.aggregate("sizes", start, take).alias("end"))
        .select("source", "gap", "filled", F.explode(F.when(F.col("end.least") < 2 * F.col("end.gap"), F.concat("end.picks", last)).otherwise(F.col("end.picks"))).alias("pick"))
        .groupBy(F.col("source").alias("s"), F.col("pick.size").alias("of_size"))
        .agg(F.sum("pick.count").alias("count"), F.min(F.col("filled") + F.col("gap") - F.col("pick.gap")).cast("bigint").alias("from"))
    )
    # One row per free copy of the sizes picked, numbered by size.
    copies = free.join(picks, same & (F.col("size") == F.col("of_size"))).select(
        "row", "source", "size", "order", "doc_id", "count", "from", F.explode(F.sequence(F.col("copies"), F.lit(repeats - 1))).alias("nth")
    )
    copies = index_in_order(copies, [F.col(c) for c in ("source", "size", "nth", "order", "doc_id", "row")], "at")
    first = copies.groupBy(F.col("source").alias("s"), F.col("size").alias("of_size")).agg(F.min("at").alias("first"))
    rank = F.col("at") - F.col("first")
    return (
        copies.join(first, same & (F.col("size") == F.col("of_size"))).filter(rank < F.col("count"))
        .groupBy("row").agg(F.array_sort(F.collect_list(F.col("from") + rank * F.col("size"))).alias("further"))
    )


def _moment(start: Column) -> Column:
    """When cumulative demand reaches the given start of a copy.

    With weights running evenly from a to b, the demand met by time t is
    a*t + (b - a)*t*t/2 out of (a + b)/2; this solves it for t.
    """
    a, b = F.col("first"), F.col("last")
    reached = F.least(F.lit(1.0), start / F.greatest(F.col("target"), F.lit(1.0)))
    met = reached * (a + b) / 2
    return F.when(a + b <= 0, reached).otherwise(F.least(F.lit(1.0), 2 * met / (a + F.sqrt(a * a + 2 * (b - a) * met))))
