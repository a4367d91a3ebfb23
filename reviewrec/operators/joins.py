"""Equi-joins that stay balanced when a few keys hold a large share of rows.

One product can hold a third of all reviews.  A plain shuffle join sends all
of that product's rows to one task.  ``split_join`` instead takes the keys
that are hot, joins their rows map-side against a broadcast copy of just
those keys' partner rows, and shuffles only the remaining rows, where no key
is hot.

Hot keys are found lazily, inside the same plan: a map-side-combined count
per key, keeping keys with at least ``MIN_HOT_ROWS`` rows, and at most the
``MAX_HOT_KEYS`` largest of them.  The broadcast side is therefore bounded by
construction (``MAX_HOT_KEYS`` keys and their partner rows), whatever the
data.  Any remaining heavy key (below the cut) holds fewer rows than each of
the ``MAX_HOT_KEYS`` hot ones, so at most a 1/MAX_HOT_KEYS share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds at least this many rows: below that one task
# handles it comfortably.
MIN_HOT_ROWS = 200_000
MAX_HOT_KEYS = 10_000


def hot_keys_from_counts(
    counts: DataFrame, key: str, count_col: str, min_rows: int = MIN_HOT_ROWS, max_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """The (at most ``max_keys``) largest keys holding at least ``min_rows`` rows."""
    return (
        counts.filter(F.col(count_col) >= F.lit(int(min_rows)))
        .orderBy(F.col(count_col).desc(), F.col(key).asc())
        .limit(int(max_keys))
        .select(key)
    )


def hot_keys(df: DataFrame, key: str, min_rows: int = MIN_HOT_ROWS, max_keys: int = MAX_HOT_KEYS) -> DataFrame:
    """Hot keys of ``df`` by a partial (map-side combined) count; null keys excluded."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_key_rows"))
    return hot_keys_from_counts(counts, key, "_key_rows", min_rows, max_keys)


def split_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """``df.join(table, key, how)`` with the rows of ``hot`` keys joined map-side.

    ``table`` should hold few rows per key (a dictionary or factor table);
    ``hot`` is a small DataFrame with the single column ``key``.  Apply
    further joins to the result rather than before it: each branch scans
    ``df`` once, so a join computed before this one would run twice.
    """
    if hot is None:
        return df.join(table, key, how)
    hot = hot.select(key)
    hot_table = table.join(F.broadcast(hot), key, "left_semi")
    hot_rows = df.join(F.broadcast(hot), key, "left_semi").join(F.broadcast(hot_table), key, how)
    cold_rows = df.join(F.broadcast(hot), key, "left_anti").join(table, key, how)
    return hot_rows.unionByName(cold_rows)
