"""Factors for reviewers who came after training, from their own ratings.

With the products held fixed, a reviewer's factors minimise the squared error
of their ratings plus a penalty, none of them negative: one half-step of the
training, for one side only.  All that the minimum depends on are sums over
the reviewer's ratings, a few numbers however many ratings there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .factors import ITEM, RATING, USER
from .joins import hot_keys, split_join

STEPS = 10_000
PRECISION = 1e-10


def least_squares(squares: np.ndarray, products: np.ndarray) -> np.ndarray:
    """For each row the x >= 0 that minimises x'Ax - 2b'x, by going through its numbers in turn.

    ``squares`` holds the matrices A, which must be positive definite, and
    ``products`` the vectors b.
    """
    found = np.zeros_like(products)
    diagonal = np.einsum("nii->ni", squares)
    for _ in range(STEPS):
        before = found.copy()
        for i in range(found.shape[1]):
            slope = products[:, i] - np.einsum("nj,nj->n", squares[:, i], found)
            found[:, i] = np.maximum(0, found[:, i] + slope / diagonal[:, i])
        if not len(found) or np.abs(found - before).max() < PRECISION:
            break
    return found


def fold_in(ratings: DataFrame, item_factors: DataFrame, reg: float = 0.5) -> DataFrame:
    """Factors for every reviewer in ``ratings`` who rated a product that has factors.

    ``ratings`` has reviewerID_index, asin_index and overall; repeated ratings
    count each.  Returns user_idx, ratings (how many were used) and features.
    """
    first = item_factors.select(F.size("features")).first()
    rank = first[0] if first else 0
    factors = item_factors.select(F.col("id").cast("bigint").alias(ITEM), F.col("features").cast("array<double>").alias("_v"))
    rows = ratings.select(USER, F.col(ITEM).cast("bigint").alias(ITEM), RATING).filter(F.col(RATING).isNotNull())
    rated = split_join(rows, factors, ITEM, "inner", hot_keys(rows, ITEM))
    v = [F.get("_v", F.lit(i)) for i in range(rank)]
    pairs = [(i, j) for i in range(rank) for j in range(i, rank)]
    # Means instead of sums, so that the same ratings k times over give the same numbers.
    means = [F.avg(v[i] * v[j]) for i, j in pairs] + [F.avg(v[i] * F.col(RATING)) for i in range(rank)]
    sums = rated.groupBy(F.col(USER).cast("bigint").alias("user_idx")).agg(
        F.count("*").alias("ratings"), F.array(*means).cast("array<double>").alias("means")
    )

    def solve(batches):
        for batch in batches:
            means = batch.column("means").flatten().to_numpy().reshape(batch.num_rows, len(pairs) + rank)
            squares = np.zeros((batch.num_rows, rank, rank))
            for at, (i, j) in enumerate(pairs):
                squares[:, i, j] = squares[:, j, i] = means[:, at]
            found = least_squares(squares + reg * np.eye(rank), means[:, len(pairs) :])
            yield pa.RecordBatch.from_arrays(
                [batch.column("user_idx"), batch.column("ratings"), pa.array(list(found), pa.list_(pa.float64()))],
                ["user_idx", "ratings", "features"],
            )

    return sums.mapInArrow(solve, "user_idx bigint, ratings bigint, features array<double>")
