"""The products most like each product, by the angle between their factors.

Products are put in blocks of similar directions.  The best ones of its own
block tell how far away a product's best ones can be at most, and only the
blocks that reach that near are searched further.  A task holds one block,
works out similarities a few rows at a time and returns only the best ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scores import dot
from .joins import hot_keys, split_join
from .ranking import index_in_order

# Products in a block, and blocks at most; with more products, blocks are larger.
BLOCK_ROWS = 4_000
MAX_BLOCKS = 5_000
# Products that ask one block in the same task.
ASKING_ROWS = 100_000
# Similarities held at a time.
TILE = 4_000_000
# Similarities are compared in units of the sixth decimal.
UNIT = 1_000_000
# Stands below every similarity, for a product and itself.
NEVER = -(1 << 62)


def _unit_rows(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = np.array(table["features"].to_pylist(), np.float64).reshape(table.num_rows, -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _best(k: int):
    def run(table: pa.Table) -> pa.Table:
        asked, others = (table.filter(pc.equal(table["asks"], asks)).sort_by("id") for asks in (True, False))
        out = {"id": [np.zeros(0, np.int64)], "similar": [np.zeros(0, np.int64)], "units": [np.zeros(0, np.int64)]}
        if len(asked) and len(others):
            ids, other_ids = asked["id"].to_numpy(), others["id"].to_numpy()
            vectors, other_vectors = _unit_rows(asked), _unit_rows(others).T
            rows = max(1, TILE // len(other_ids))
            for start in range(0, len(ids), rows):
                units = np.rint(vectors[start : start + rows] @ other_vectors * UNIT).astype(np.int64)
                # One number that orders by similarity and then by the smaller id.
                order = units * len(other_ids) - np.arange(len(other_ids))
                order[ids[start : start + rows, None] == other_ids] = NEVER
                top = np.argpartition(-order, min(k, len(other_ids)) - 1, axis=1)[:, :k]
                row = np.arange(len(units))[:, None].repeat(top.shape[1], 1)
                real = order[row, top] > NEVER
                out["id"].append(ids[start + row[real]])
                out["similar"].append(other_ids[top[real]])
                out["units"].append(units[row[real], top[real]])
        return pa.table({name: np.concatenate(parts) for name, parts in out.items()})

    return run


def _along_curve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the place on a curve that keeps similar directions together (Z-order)."""
    for batch in batches:
        units = _unit_rows(batch)[:, :20]
        bits = 60 // max(1, units.shape[1])
        steps = np.clip((units + 1) / 2 * (1 << bits), 0, (1 << bits) - 1).astype(np.int64)
        curve = np.zeros(len(units), np.int64)
        for bit in reversed(range(bits)):
            for axis in steps.T:
                curve = curve * 2 + (axis >> bit & 1)
        yield batch.append_column("curve", pa.array(curve))


def _box(table: pa.Table) -> pa.Table:
    """The smallest and largest value of a block's directions along every axis."""
    units = _unit_rows(table)
    return pa.table({"block": table["block"][:1], "low": [units.min(0).tolist()], "high": [units.max(0).tolist()]})


def _within_reach(keys: np.ndarray, low: np.ndarray, high: np.ndarray):
    """One row per product and other block that may hold one as similar as ``least`` units."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, TILE // len(keys))
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                gap = np.zeros((part.num_rows, len(keys)))
                for axis, smallest, largest in zip(_unit_rows(part).T, low.T, high.T):
                    gap += np.maximum(0, np.maximum(smallest - axis[:, None], axis[:, None] - largest)) ** 2
                # The squared distance of two directions is 2 - 2 * cosine; half a unit is lost in rounding.
                reach = 2 - 2 * (part["least"].to_numpy() - 0.501) / UNIT
                row, block = np.nonzero((gap <= reach[:, None]) & (keys != part["block"].to_numpy()[:, None]))
                yield part.select(["id", "features"]).take(pa.array(row)).append_column("block", pa.array(keys[block]))

    return run


def similar_items(item_factors: DataFrame, k: int = 3, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` most similar other products of each: item_idx, rank, similar_idx and similarity.

    The similarity is the cosine of the factors, rounded to six decimals;
    equal ones are ranked by the smaller index.  Products whose factors are
    all 0 have no direction and are left out.
    """
    items = item_factors.select(F.col("id").cast("bigint").alias("id"), "features").filter(F.exists("features", lambda x: x != 0))
    vector = f"id bigint, features {items.schema['features'].dataType.simpleString()}"
    placed = index_in_order(items.mapInArrow(_along_curve, f"{vector}, curve bigint"), [F.col("curve"), F.col("id")], "place")
    size = max(block_rows, math.ceil(placed.count() / MAX_BLOCKS))
    items = placed.select("id", "features", F.floor(F.col("place") / size).cast("bigint").alias("block")).checkpoint(eager=True)

    def search(asking: DataFrame) -> DataFrame:
        """The best ones in the blocks that ``asking`` (id, features, block) names."""
        parts = asking.groupBy("block").agg(F.ceil(F.count("*") / ASKING_ROWS).alias("parts"))
        asked = asking.join(parts, "block").select("id", "features", "block", F.pmod(F.xxhash64("id"), "parts").alias("part"), F.lit(True).alias("asks"))
        every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part")
        others = items.join(parts, "block").select("id", "features", "block", every, F.lit(False).alias("asks"))
        return asked.unionByName(others).groupBy("block", "part").applyInArrow(_best(k), "id bigint, similar bigint, units bigint").checkpoint(eager=True)

    near = search(items)
    boxes = items.groupBy("block").applyInArrow(_box, "block bigint, low array<double>, high array<double>").collect()
    if len(boxes) > 1:
        keys, low, high = (np.array([box[name] for box in boxes]) for name in ("block", "low", "high"))
        # Without k products in the own block, all others are within reach.
        least = near.groupBy("id").agg(F.when(F.count("*") >= k, F.min("units")).alias("least"))
        asking = items.join(least, "id", "left").withColumn("least", F.coalesce("least", F.lit(-2 * UNIT)))
        near = near.unionByName(search(asking.mapInArrow(_within_reach(keys, low, high), f"{vector}, block bigint").checkpoint(eager=True)))
    # At most k rows per product and block.
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.col("units").desc(), "similar"))
    return near.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        F.col("id").alias("item_idx"), "rank", F.col("similar").alias("similar_idx"), (F.col("units") / F.lit(float(UNIT))).alias("similarity")
    )


def closest_rated(recommended: DataFrame, rated: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Per recommendation (user_idx, rank, item_idx) the most similar other product that the reviewer has rated.

    ``rated`` (user_idx, because_idx) holds each pair once.  Returns user_idx,
    rank, because_idx and similarity as in ``similar_items``; recommendations
    without any such product give no row.
    """
    norm = F.sqrt(dot(F.col("features"), F.col("features")))
    vectors = item_factors.select(F.col("id").cast("bigint").alias("id"), "features", norm.alias("norm")).filter("norm > 0")
    wanted = recommended.join(vectors.toDF("item_idx", "_v", "_n"), "item_idx")
    known = split_join(rated, vectors.toDF("because_idx", "_w", "_m"), "because_idx", "inner", hot_keys(rated, "because_idx"))
    similarity = F.round(dot(F.col("_v"), F.col("_w")) / F.col("_n") / F.col("_m"), 6)
    best = wanted.join(known, "user_idx").filter("item_idx != because_idx").groupBy("user_idx", "rank").agg(
        F.min(F.struct((-similarity).alias("distance"), "because_idx")).alias("best")
    )
    return best.select("user_idx", "rank", "best.because_idx", (F.lit(0.0) - F.col("best.distance")).alias("similarity"))
