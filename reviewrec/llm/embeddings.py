"""Near-duplicate embeddings by an inverted multi-index.

Each vector is cut into two halves, and each half has a codebook of its own.
The pairs of codewords form a grid of cells; a vector lives in the cell of its
nearest codewords.  To find its neighbours, a vector walks the two codebooks
from near to far and visits the cells in order of distance until the wanted
share of neighbours is covered.  There, cosines decide.

Every pair of cells is visited from one side only, so each pair of vectors
meets once at most, and links can be counted without listing pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.identity import content_digest
from ..operators.joins import hot_keys_from_counts, split_join
from .common import stored
from .near_duplicates import connected

SIMILARITY = 0.95
# Share of neighbours at exactly the similarity wanted that the visited cells hold.
RECALL = 0.99
# Vectors in a cell, about, and at most in each of the two blocks that are compared at a time.
CELL_ROWS = 4096
# Vectors that the codebooks are fitted on, and codewords per half, at most.
SAMPLE = 20_000
CODEWORDS = 1024
# Vectors whose cosines with all others of their blocks are worked out at once.
TILE = 512


def unit(vectors: np.ndarray) -> np.ndarray:
    """The rows at length 1, in double precision; very large and very small ones don't overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _distances(points: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all codewords."""
    squares = (points**2).sum(axis=1)[:, None] + (codewords**2).sum(axis=1)
    return np.maximum(squares - 2 * points @ codewords.T, 0)


def _codebook(points: np.ndarray, size: int, draw: np.random.Generator, steps: int = 12) -> np.ndarray:
    """``size`` codewords for the points, by k-means."""
    codewords = points[draw.choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(steps):
        nearest = _distances(points, codewords).argmin(axis=1)
        members = np.bincount(nearest, minlength=len(codewords))
        sums = np.zeros_like(codewords)
        np.add.at(sums, nearest, points)
        codewords = np.where(members[:, None] > 0, sums / np.maximum(members, 1)[:, None], codewords)
    return codewords


class Grid:
    """Two codebooks for vectors of one length, and how far a vector has to walk from its nearest cell."""

    def __init__(self, sample: np.ndarray, codewords: int, similarity: float, recall: float):
        draw = np.random.default_rng(0)
        self.half = sample.shape[1] // 2
        self.codebooks = [_codebook(part, codewords, draw) for part in self._halves(sample)]
        # Neighbours at the least similarity wanted, in random directions, show how far one has to walk.
        aside = draw.normal(size=sample.shape)
        aside -= (aside * sample).sum(axis=1, keepdims=True) * sample
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
        neighbours = similarity * sample + math.sqrt(1 - similarity**2) * aside
        rows = np.arange(len(sample))
        self.reach = float(np.quantile(
            sum(own[rows, theirs.argmin(axis=1)] for own, theirs in zip(self._detours(sample), self._detours(neighbours))), recall
        ))

    def _halves(self, vectors):
        return vectors[:, : self.half], vectors[:, self.half :]

    def _detours(self, vectors):
        """How much further each codeword is than the nearest one, for both halves."""
        for part, codewords in zip(self._halves(vectors), self.codebooks):
            distances = _distances(part, codewords)
            yield distances - distances.min(axis=1, keepdims=True)

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The home cell of each vector, and the cells within reach as (vector, cell) pairs."""
        first, second = self._detours(vectors)
        width = second.shape[1]
        home = first.argmin(axis=1) * width + second.argmin(axis=1)
        orders = first.argsort(axis=1), second.argsort(axis=1)
        first, second = np.take_along_axis(first, orders[0], 1), np.take_along_axis(second, orders[1], 1)
        rows, cells = [], []
        for step in range(first.shape[1]):
            left = self.reach - first[:, step]
            walking = np.flatnonzero(left >= 0)
            if not len(walking):
                break
            row, other = np.nonzero(second[walking] <= left[walking, None])
            row = walking[row]
            rows.append(row)
            cells.append(orders[0][row, step] * width + orders[1][row, other])
        return home, np.concatenate(rows), np.concatenate(cells)


def _usable(vector: Column) -> Column:
    """Whether all components are finite numbers and one at least isn't 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _vectors(column: pa.Array) -> np.ndarray:
    """An Arrow column of arrays of equal length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _placed(classes: DataFrame, grids: dict[int, Grid]) -> DataFrame:
    """Add to each vector the cells where it is compared: its home first, then those it visits.

    A cell is a pair of the vectors' length and a number in their grid.  A
    vector only visits cells with a higher number than its home has; from the
    others its neighbours visit it.  Lengths that have no grid have one cell.
    """

    def run(batches):
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            cells = [[0]] * len(lengths)
            for length in np.unique(lengths):
                if length not in grids:
                    continue
                at = np.flatnonzero(lengths == length)
                home, rows, visits = grids[length].cells(unit(_vectors(batch.column("vector").take(pa.array(at)))))
                found = [[cell] for cell in home.tolist()]
                further = visits > home[rows]
                for row, cell in zip(rows[further].tolist(), visits[further].tolist()):
                    found[row].append(cell)
                for row, cell in zip(at.tolist(), found):
                    cells[row] = cell
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))], [*batch.schema.names, "cells"])

    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in classes.schema)
    return classes.mapInArrow(run, f"{schema}, cells array<int>")


def linked_groups(linked: np.ndarray) -> np.ndarray:
    """The connected component of each row of a symmetric table of links, named by its first member."""
    group = np.full(len(linked), -1)
    for start in range(len(linked)):
        if group[start] >= 0:
            continue
        group[start], edge = start, np.array([start])
        while len(edge):
            edge = np.flatnonzero(linked[edge].any(axis=0) & (group < 0))
            group[edge] = start
    return group


def _compare(similarity: float):
    """Compare two blocks of a cell: per linked vector, its number of links there and a member of its group."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("vec")
        vec, copies, home, block = (table[name].to_numpy() for name in ("vec", "copies", "home", "block"))
        vectors = unit(_vectors(table["vector"].combine_chunks()))
        linked = np.zeros((len(vec), len(vec)), bool)
        links = np.zeros(len(vec), np.int64)
        for start in range(0, len(vec), TILE):
            rows = slice(start, start + TILE)
            near = vectors[rows] @ vectors.T >= similarity
            near &= home[rows, None] | home
            if block[0] != block[-1] or (block != block[0]).any():
                near &= block[rows, None] != block
            near[np.arange(near.shape[0]), np.arange(start, start + near.shape[0])] = False
            linked[rows] = near
            some = near.any(axis=1)
            links[start + np.flatnonzero(some)] = [copies[row].sum() for row in near[some]]
        found = np.flatnonzero(links)
        group = found[linked_groups(linked[np.ix_(found, found)])] if len(found) else found
        return pa.table({"vec": vec[found], "links": links[found], "first": vec[group]})

    return run


def embedding_duplicates(
    vectors: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Group vectors (vec_id, embedding) that are linked by a cosine of at least ``similarity``.

    Returns one row per input row: vec_id (bigint), n_links (other rows linked
    with it directly), component_id (the smallest vec_id that links lead to,
    its own included) and kept (whether that is the row's own).  No pair below
    the similarity is linked.  About ``recall`` of those exactly at it are
    found, and more of the closer ones; copies of a vector always are.

    Vectors that are null, empty, zero or hold null or infinite components or
    NaN are linked with nothing, and so are rows without an id.  Vectors of
    different lengths aren't compared.  Rows that repeat an id count each.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").alias("vector"))
    rows = rows.withColumn("content", F.when(F.col("vec_id").isNotNull() & _usable(F.col("vector")), content_digest(rows, ["vector"])))
    # Copies are one vector, named by the smallest id.
    classes = stored(
        rows.filter(F.col("content").isNotNull()).groupBy("content")
        .agg(F.min("vec_id").alias("vec"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
        .withColumn("length", F.size("vector"))
    )
    codewords = max(1, min(CODEWORDS, round(math.sqrt(classes.count() / cell_rows))))
    sample = classes.orderBy("content").limit(SAMPLE).select("length", "vector").toArrow().combine_chunks()
    grids = {
        length: Grid(unit(_vectors(sample.filter(pc.equal(sample["length"], length))["vector"].combine_chunks())), codewords, similarity, recall)
        for length in pc.unique(sample["length"]).to_pylist()
    }

    placed = stored(_placed(classes.select("vec", "copies", "length", "vector"), grids))
    at = placed.select("vec", "copies", "length", "vector", F.posexplode("cells").alias("nth", "cell"))
    # Full cells are cut into blocks, and every two blocks are compared.  There are CODEWORDS**2 cells per length at most.
    blocks = at.groupBy("length", "cell").agg(F.ceil(F.count("*") / cell_rows).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("vec"), F.col("blocks")).cast("int")
    at = at.join(F.broadcast(blocks), ["length", "cell"]).select(
        "vec", "copies", "vector", "length", "cell", (F.col("nth") == 0).alias("home"), block.alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    )
    pairs = at.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other")
    found = stored(
        pairs.groupBy("length", "cell", "low", "high").applyInArrow(_compare(similarity), "vec bigint, links bigint, first bigint")
    )

    groups = connected(found.filter("vec != first").select(F.col("vec").alias("a"), F.col("first").alias("b")).distinct())
    links = found.groupBy("vec").agg(F.sum("links").alias("links"))
    summary = stored(
        classes.select("content", "vec", "copies").join(links, "vec", "left").join(groups, F.col("vec") == F.col("id"), "left")
        .select("content", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec").alias("group"))
    )
    hot = hot_keys_from_counts(summary, "content", "copies")
    component = F.coalesce("group", "vec_id")
    return split_join(rows.select("vec_id", "content"), summary, "content", "left", hot).select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
