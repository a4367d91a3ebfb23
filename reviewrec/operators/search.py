"""The items with the highest dot products for many users, without scoring every pair.

Users whose factors point in similar directions are put in one cell.  An item
can be left out for a whole cell when there are k others that beat it for every
direction in the cell; most items are.  Within a cell the same is done for ever
smaller groups of users, and only the few items that are left are scored.  The
answer is exact: cells only decide how much is left out early.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import ensure_checkpointing
from ..functions.scores import dot

# Cells at most, and users that are worth a cell of their own.
MAX_CELLS = 512
CELL_USERS = 500
# Steps per unit that cells may have along each of the first factors.
STEPS = (0, 1, 2, 3, 4, 6, 8, 12, 16)
CELL_FACTORS = 5
# Users and items that a task holds at a time.
GROUP_USERS = 20_000
GROUP_ITEMS = 200_000
# Scores held at a time, and the sizes of groups that are no longer split.
TILE = 2_000_000
FEW_USERS, FEW_ITEMS = 64, 256
# Rounding errors of a score, per unit of the vectors' size.
SLACK = 1e-12


def _contenders(vectors: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray, rivals: np.ndarray, k: int) -> np.ndarray:
    """Places of the items that may be among the k best for a direction between ``low`` and ``high``.

    An item is left out if all k ``rivals`` beat it wherever the direction lies.
    """
    if not low.any() and not high.any():
        # All scores are 0, so the smallest ids win.
        return np.argsort(ids)[:k]
    if len(rivals) < k:
        return np.arange(len(ids))
    middle, reach = (low + high) / 2, (high - low) / 2
    slack = SLACK * (np.abs(vectors).sum(1).max(initial=0) + np.abs(rivals).sum(1).max())
    beaten = np.arange(len(ids))
    kept = []
    for rival in rivals:
        ahead = vectors[beaten] - rival
        stays = ahead @ middle + np.abs(ahead) @ reach >= -slack
        kept.append(beaten[stays])
        beaten = beaten[~stays]
    return np.sort(np.concatenate(kept))


def _score(users: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``users``, item ids and scores of the k best items each, ties to the smaller id."""
    scores = np.zeros((len(users), len(ids)))
    for user, item in zip(users.T, vectors.T):
        scores += user[:, None] * item
    row, column = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, -k, None]) if len(ids) > k else np.indices(scores.shape).reshape(2, -1)
    score = scores[row, column]
    order = np.lexsort((ids[column], -score, row))
    row, column, score = row[order], column[order], score[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[best], ids[column[best]], score[best]


def _search(users: np.ndarray, directions: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
    """Places in ``users``, item ids and scores of everyone's k best items."""
    groups = [(np.arange(len(users)), np.arange(len(ids)))]
    while groups:
        rows, items = groups.pop()
        within = directions[rows]
        low, high = within.min(0), within.max(0)
        if len(items) > k:
            centre = vectors[items] @ ((low + high) / 2)
            rivals = vectors[items[np.argpartition(-centre, k - 1)[:k]]]
            items = items[_contenders(vectors[items], ids[items], low, high, rivals, k)]
        widest = np.argmax(high - low)
        if len(rows) > FEW_USERS and len(items) > FEW_ITEMS and high[widest] > low[widest]:
            rows = rows[np.argsort(within[:, widest])]
            groups += [(half, items) for half in np.array_split(rows, 2)]
            continue
        step = max(1, TILE // max(1, len(items)))
        for start in range(0, len(rows), step):
            part = rows[start : start + step]
            row, item, score = _score(users[part], vectors[items], ids[items], k)
            yield part[row], item, score


def _matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """The factor columns, one row per vector."""
    return np.column_stack([np.asarray(table[name]) for name in table.schema.names if name.startswith("factor_")])


def _leaders(centres: np.ndarray, keys: np.ndarray, k: int):
    """The k items of each partition that score best at the centre of every cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            vectors, ids = _matrix(batch), np.asarray(batch["item_idx"])
            fresh = np.broadcast_to(vectors, (len(keys), *vectors.shape)), np.broadcast_to(ids, (len(keys), len(ids))), centres @ vectors.T
            if len(ids) > k:
                top = np.argpartition(-fresh[2], k - 1, axis=1)[:, :k]
                fresh = vectors[top], ids[top], np.take_along_axis(fresh[2], top, 1)
            best = fresh if best is None else tuple(np.concatenate(pair, 1) for pair in zip(best, fresh))
            top = np.argsort(-best[2], axis=1)[:, :k]
            best = np.take_along_axis(best[0], top[:, :, None], 1), np.take_along_axis(best[1], top, 1), np.take_along_axis(best[2], top, 1)
        if best is not None:
            flat = best[0].reshape(-1, centres.shape[1])
            columns = {"cell": keys.repeat(best[1].shape[1]), "item_idx": best[1].ravel(), "score": best[2].ravel()}
            yield pa.RecordBatch.from_pydict(columns | {f"factor_{i}": values for i, values in enumerate(flat.T)})

    return run


def _left(low: np.ndarray, high: np.ndarray, keys: np.ndarray, rivals: list[np.ndarray], k: int):
    """For every cell the items that can't be left out for it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, ids = _matrix(batch), np.asarray(batch["item_idx"])
            places = [_contenders(vectors, ids, low[i], high[i], rivals[i], k) for i in range(len(keys))]
            cells = pa.array(keys.repeat([len(found) for found in places]))
            yield batch.take(pa.array(np.concatenate(places))).append_column("cell", cells)

    return run


def _group(k: int):
    def run(users: pa.Table, items: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(users) and len(items):
            vectors = _matrix(users)
            length = np.linalg.norm(vectors, axis=1, keepdims=True)
            directions = np.divide(vectors, length, out=np.zeros_like(vectors), where=length > 0)
            found += _search(vectors, directions, _matrix(items), np.asarray(items["item_idx"]), k)
        row, item, score = (np.concatenate(parts) for parts in zip(*found))
        return pa.table({"user_idx": np.asarray(users["user_idx"], np.int64)[row], "item_idx": item, "score": score})

    return run


def best_items(users: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ``k`` items with the highest dot products for each user: user_idx, rank, item_idx and score (double).

    ``users`` (user_idx, features) and ``items`` (item_idx, features) hold each
    index once.  Ties go to the smaller item index.
    """
    spark = users.sparkSession
    ensure_checkpointing(spark)
    first = items.select(F.size("features")).first()
    if first is None:
        return spark.createDataFrame([], "user_idx bigint, rank int, item_idx bigint, score double")
    names = [f"factor_{i}" for i in range(first[0])]
    columns = [F.get("features", F.lit(i)).cast("double").alias(name) for i, name in enumerate(names)]
    # Of items with equal factors only the k smallest indices can be among the best.
    twin = F.row_number().over(Window.partitionBy("features").orderBy("item_idx"))
    items = items.withColumn("twin", twin).filter(F.col("twin") <= k).select("item_idx", *columns)
    # A stated number of partitions: the rows are little data but much work, so small parts must not be merged.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    items = items.repartition(tasks, "item_idx").checkpoint(eager=True)
    length = F.sqrt(dot(F.col("features"), F.col("features")))
    users = users.select("user_idx", *columns, length.alias("length")).checkpoint(eager=True)

    # The finest cells that aren't too many.
    length = F.col("length")
    units = [F.when(length > 0, F.col(name) / length).otherwise(0.0) for name in names]

    def cell(steps: int):
        return F.xxhash64(length > 0, *(F.floor(unit * steps) for unit in units[:CELL_FACTORS]))

    counts = users.agg(F.count("*").alias("users"), *(F.approx_count_distinct(cell(steps)).alias(f"cells_{steps}") for steps in STEPS)).first()
    allowed = min(MAX_CELLS, counts["users"] // CELL_USERS)
    users = users.withColumn("cell", cell(max(steps for steps in STEPS if steps == 0 or counts[f"cells_{steps}"] <= allowed)))
    bounds = users.groupBy("cell").agg(F.count("*").alias("users"), F.array(*map(F.min, units)).alias("low"), F.array(*map(F.max, units)).alias("high")).collect()
    if not bounds:
        return spark.createDataFrame([], "user_idx bigint, rank int, item_idx bigint, score double")
    keys, low, high = (np.array([row[name] for row in bounds]) for name in ("cell", "low", "high"))

    # At most k items per cell pass through here.
    factors = ", ".join(f"{name} double" for name in names)
    leaders = items.mapInArrow(_leaders((low + high) / 2, keys, k), f"cell bigint, item_idx bigint, score double, {factors}")
    place = F.row_number().over(Window.partitionBy("cell").orderBy(F.col("score").desc(), "item_idx"))
    rivals: dict[int, list] = {key: [] for key in keys.tolist()}
    for row in leaders.withColumn("place", place).filter(F.col("place") <= k).collect():
        rivals[row["cell"]].append([row[name] for name in names])
    left = items.mapInArrow(_left(low, high, keys, [np.array(rivals[key]) for key in keys.tolist()], k), f"item_idx bigint, {factors}, cell bigint")
    left = left.checkpoint(eager=True)

    # Large cells are dealt over several groups: each part of their users meets each part of their items.
    sizes = {row["cell"]: row["count"] for row in left.groupBy("cell").count().collect()}
    parts = [(row["cell"], math.ceil(row["users"] / GROUP_USERS), math.ceil(sizes[row["cell"]] / GROUP_ITEMS)) for row in bounds]
    parts = F.broadcast(spark.createDataFrame(parts, "cell bigint, user_parts int, item_parts int"))

    def own(index: str, count: str):
        return F.pmod(F.xxhash64(index), F.col(count))

    def every(count: str):
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count).cast("bigint") - 1))

    group = ["cell", "user_part", "item_part"]
    users = users.join(parts, "cell").select("user_idx", *names, "cell", own("user_idx", "user_parts").alias("user_part"), every("item_parts").alias("item_part"))
    left = left.join(parts, "cell").select("item_idx", *names, "cell", every("user_parts").alias("user_part"), own("item_idx", "item_parts").alias("item_part"))
    users, left = (side.repartition(tasks, *group).groupBy(*group) for side in (users, left))
    found = users.cogroup(left).applyInArrow(_group(k), "user_idx bigint, item_idx bigint, score double")
    rank = F.row_number().over(Window.partitionBy("user_idx").orderBy(F.col("score").desc(), "item_idx"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("user_idx", "rank", "item_idx", "score")
