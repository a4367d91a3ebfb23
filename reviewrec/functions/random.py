"""Seeded, partition-independent random draws as column expressions.

``draw(purpose, seed, id)`` hashes a row identity with a purpose label and a
seed into 52 uniform bits.  The value depends only on the row, never on how
Spark partitions the data, so a seeded sample or split is reproducible on any
cluster size.  Each operator uses its own purpose, which keeps the draws of
different steps independent (otherwise the five-star rows that survive
balancing would all land on the same side of the train/test split).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DRAW_BITS = 52
DRAW_SPAN = float(1 << DRAW_BITS)
DEFAULT_SEED = 42


def draw(purpose: str, seed: int, *id_cols: str | Column) -> Column:
    """A bigint uniform on [0, 2**52), fixed by (purpose, seed, row id)."""
    cols = [F.col(c) if isinstance(c, str) else c for c in id_cols]
    h = F.xxhash64(F.lit(f"{purpose}:{seed}"), *cols)
    return h.bitwiseAND(F.lit((1 << DRAW_BITS) - 1))


def uniform(purpose: str, seed: int, *id_cols: str | Column) -> Column:
    """A double uniform on [0, 1), fixed by (purpose, seed, row id)."""
    return draw(purpose, seed, *id_cols) / F.lit(DRAW_SPAN)
