"""Seeded sampling and splitting, exact where sizes are promised.

Every row gets a seeded 52-bit draw from its identity (see
``functions.random``), so results are the same under any partitioning.

* Bernoulli sampling (``sample_fraction``) and the train/test ``split`` are a
  single map-side filter.
* Fixed-size sampling (``sample_n``) keeps the n rows with the smallest
  draws.  Sorting everything would end in one task, so it follows the
  accept/wait-list scheme of scalable simple random sampling (Meng, ICML
  2013): rows far below the expected cut are accepted outright, rows far
  above are rejected, and only a thin wait-list around the cut (about
  20*sqrt(n) rows) is ordered.  The scheme checks that the cut really falls
  in the wait-list and widens it when it does not, so the result is exact.
* Stratified sampling applies the same scheme per product, with exact
  largest-remainder quotas.  Products with many rows have their parameters
  broadcast (their number is bounded), so no task receives a whole hot
  product; small products are ranked whole.  Only the narrow (product, row
  id, draw) projection is shuffled; the chosen ids select the full rows.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import ensure_checkpointing
from ..functions.random import DEFAULT_SEED, DRAW_BITS, draw, uniform
from .joins import MIN_HOT_ROWS, hot_keys_from_counts, split_join
from .ranking import index_in_order

SPAN = 1 << DRAW_BITS
_U = "_draw"
# Width of the wait-list in standard deviations.
Z = 10.0
# Chosen row ids are broadcast to select full rows when they fit in this
# many bytes (at a generous ID_BYTES per id).  Beyond it their hashes are, which
# leaves little more than the chosen rows to shuffle, as long as these fit.
ID_BYTES = 64
HASH_BYTES = 16
BROADCAST_ID_BYTES = 512 * 1024 * 1024


def sample_fraction(df: DataFrame, fraction: float, id_col: str, seed: int = DEFAULT_SEED, purpose: str = "fraction") -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.filter(uniform(purpose, seed, id_col) < F.lit(float(fraction)))


def approx_sample_n(df: DataFrame, n: int, id_col: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """About n rows in one pass: Bernoulli with p = min(1, n / rows)."""
    total = df.count()
    p = 1.0 if total == 0 else min(1.0, max(n, 0) / total)
    return sample_fraction(df, p, id_col, seed, purpose="approx")


def _bounds(n: float, total: float, z: float = Z) -> tuple[int, int]:
    """Draw thresholds around the expected cut n/total, as 52-bit integers."""
    if n <= 0:
        return 0, 0
    if n >= total:
        return SPAN, SPAN
    width = z * math.sqrt(n) + z
    lo = max(0.0, (n - width) / total)
    hi = min(1.0, (n + width) / total)
    return int(math.floor(lo * SPAN)), min(SPAN, int(math.ceil(hi * SPAN)))


def sample_n(df: DataFrame, n: int, id_col: str, seed: int = DEFAULT_SEED, purpose: str = "sample") -> DataFrame:
    """Exactly min(n, rows) rows: those with the n smallest draws (ties by id)."""
    total = df.count()
    if n >= total:
        return df
    if n <= 0:
        return df.limit(0)
    u = draw(purpose, seed, id_col)
    keyed = df.withColumn(_U, u)
    z = Z
    lo, hi = _bounds(n, total, z)
    while True:
        got = keyed.agg(
            F.count_if(F.col(_U) < lo).alias("a"),
            F.count_if((F.col(_U) >= lo) & (F.col(_U) < hi)).alias("w"),
        ).first()
        accepted, waiting = got["a"], got["w"]
        if accepted <= n <= accepted + waiting:
            break
        # The cut fell outside the wait-list (vanishingly rare): widen it
        # step by step, so the wait-list stays as small as the data allows.
        z = max(z * 4, 1.0)
        lo, hi = _bounds(n, total, z) if z < 1e6 else (0, SPAN)
    head = keyed.filter(F.col(_U) < lo)
    cut = (
        keyed.filter((F.col(_U) >= lo) & (F.col(_U) < hi))
        .orderBy(F.col(_U), F.col(id_col))
        .limit(n - accepted)
    )
    return head.unionByName(cut).drop(_U)


def stratum_quotas(df: DataFrame, by: str, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per stratum: rows, base = floor(n*rows/N) and quota (base or base + 1).

    The n - sum(base) leftover rows go to the strata with the largest
    remainders, ties decided by a seeded hash of the stratum, then by the
    stratum itself.  Null strata are excluded.  Arithmetic is exact (decimal).
    """
    # One row per stratum; checkpointed because the total, the leftover and
    # the ranking all read it, and recomputing it would rescan the data.
    ensure_checkpointing(df.sparkSession)
    counts = df.filter(F.col(by).isNotNull()).groupBy(by).agg(F.count("*").alias("rows")).checkpoint(eager=True)
    total = counts.agg(F.sum("rows")).first()[0] or 0
    take = min(max(int(n), 0), int(total))
    if total == 0:
        return counts.select(by, "rows", F.lit(0).cast("bigint").alias("base"), F.lit(0).cast("bigint").alias("quota"))
    dec = "decimal(38,0)"
    scaled = F.lit(take).cast(dec) * F.col("rows").cast(dec)
    whole = F.lit(total).cast(dec)
    # Exact integer arithmetic: remainder first, then an exact division.
    with_base = counts.withColumn("_rem", scaled % whole).withColumn(
        "base", ((scaled - F.col("_rem")) / whole).cast("bigint")
    )
    leftover = take - (with_base.agg(F.sum("base")).first()[0] or 0)
    if leftover == 0:
        return with_base.select(by, "rows", "base", F.col("base").alias("quota"))
    ranked = index_in_order(
        with_base.withColumn("_tie", F.xxhash64(F.lit(f"quota:{seed}"), F.col(by))),
        [F.col("_rem").desc(), F.col("_tie").asc(), F.col(by).asc()],
        "_rk",
    )
    return ranked.select(
        by,
        "rows",
        "base",
        (F.col("base") + F.when(F.col("_rk") < F.lit(leftover), 1).otherwise(0)).cast("bigint").alias("quota"),
    )


def _group_bounds(rows_col, quota_col, z: float = Z):
    """Per-group accept/wait-list thresholds (52-bit) as column expressions."""
    rows = rows_col.cast("double")
    q = quota_col.cast("double")
    width = F.lit(z) * F.sqrt(q) + F.lit(z)
    lo = F.greatest(F.lit(0.0), (q - width) / rows)
    hi = F.least(F.lit(1.0), (q + width) / rows)
    lo_t = F.when(q <= 0, F.lit(0)).when(q >= rows, F.lit(SPAN)).otherwise(F.floor(lo * F.lit(float(SPAN))))
    hi_t = F.when(q <= 0, F.lit(0)).when(q >= rows, F.lit(SPAN)).otherwise(F.ceil(hi * F.lit(float(SPAN))))
    return lo_t.cast("bigint"), F.least(hi_t.cast("bigint"), F.lit(SPAN))


def sample_by_quota(
    df: DataFrame,
    by: str,
    quotas: DataFrame,
    id_col: str,
    seed: int = DEFAULT_SEED,
    purpose: str = "stratified",
    hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """For each stratum, the ``quota`` rows with the smallest draws.

    ``quotas`` has columns (by, rows, quota).  Rows of strata absent from
    ``quotas`` or with quota 0 are never drawn.

    The choice is made on a narrow projection (stratum, row id, draw), so
    only that is shuffled by stratum; the chosen ids (exactly sum(quota) of
    them) then select the full rows with a semi-join, broadcast when that
    many ids, or at least their hashes, fit in ``BROADCAST_ID_BYTES``.
    """
    hot = hot_keys_from_counts(quotas, by, "rows", hot_rows)
    lo_t, hi_t = _group_bounds(F.col("rows"), F.col("quota"))
    params = quotas.filter(F.col("quota") > 0).select(by, "rows", "quota", lo_t.alias("_lo"), hi_t.alias("_hi"))
    narrow = df.select(by, id_col, draw(purpose, seed, id_col).alias(_U))

    z = Z
    while True:
        keyed = split_join(narrow, params, by, "inner", hot)
        tally = keyed.groupBy(by).agg(
            F.count_if(F.col(_U) < F.col("_lo")).alias("_acc"),
            F.count_if((F.col(_U) >= F.col("_lo")) & (F.col(_U) < F.col("_hi"))).alias("_wait"),
            F.first("quota").alias("quota"),
        )
        bad = tally.filter((F.col("_acc") > F.col("quota")) | (F.col("_acc") + F.col("_wait") < F.col("quota")))
        if bad.limit(1).count() == 0:
            break
        # A cut fell outside its wait-list (vanishingly rare): widen the
        # wait-lists of those strata step by step, to their full range at last.
        z = max(z * 4, 1.0)
        wide_lo, wide_hi = _group_bounds(F.col("rows"), F.col("quota"), z) if z < 1e6 else (F.lit(0), F.lit(SPAN))
        flagged = F.col("_bad").isNotNull()
        params = (
            params.join(bad.select(by, F.lit(True).alias("_bad")), by, "left")
            .withColumn("_lo", F.when(flagged, wide_lo).otherwise(F.col("_lo")).cast("bigint"))
            .withColumn("_hi", F.when(flagged, wide_hi).otherwise(F.col("_hi")).cast("bigint"))
            .drop("_bad")
            .checkpoint(eager=True)
        )

    accepted = keyed.filter(F.col(_U) < F.col("_lo")).select(id_col)
    waiting = keyed.filter((F.col(_U) >= F.col("_lo")) & (F.col(_U) < F.col("_hi")))
    waiting = split_join(waiting, tally.select(by, "_acc"), by, "inner", hot)
    w = Window.partitionBy(by).orderBy(F.col(_U), F.col(id_col))
    ranked = waiting.withColumn("_rn", F.row_number().over(w))
    chosen = accepted.unionByName(ranked.filter(F.col("_rn") + F.col("_acc") <= F.col("quota")).select(id_col))
    count = quotas.agg(F.sum("quota")).first()[0] or 0
    if count * ID_BYTES <= BROADCAST_ID_BYTES:
        chosen = F.broadcast(chosen)
    elif count * HASH_BYTES <= BROADCAST_ID_BYTES:
        chosen = chosen.checkpoint(eager=True)
        hashes = chosen.select(F.xxhash64(id_col).alias(_U))
        df = df.join(F.broadcast(hashes), F.xxhash64(id_col) == F.col(_U), "left_semi")
    return df.join(chosen, id_col, "left_semi")


def stratified_sample(
    df: DataFrame, by: str, n: int, id_col: str, seed: int = DEFAULT_SEED, hot_rows: int = MIN_HOT_ROWS
) -> DataFrame:
    """Exactly min(n, rows) rows with per-stratum largest-remainder quotas."""
    eligible = df.filter(F.col(by).isNotNull())
    if n >= eligible.count():
        return eligible
    quotas = stratum_quotas(eligible, by, n, seed)
    return sample_by_quota(eligible, by, quotas, id_col, seed, hot_rows=hot_rows)


def approx_stratified_sample(df: DataFrame, by: str, n: int, id_col: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Bernoulli with one fraction f = min(1, n/N) for every stratum."""
    eligible = df.filter(F.col(by).isNotNull())
    return approx_sample_n(eligible, n, id_col, seed)


def split(
    df: DataFrame, id_col: str, weights=(0.8, 0.2), seed: int = DEFAULT_SEED, names=("train", "test"), side: str = "side", purpose: str = "split"
) -> DataFrame:
    """Tag each row with the side its draw falls in; sides are disjoint and cover all rows.

    To split a side further, name another ``purpose``: its draws are independent of the first ones.
    """
    if len(weights) != len(names):
        raise ValueError("one name per weight")
    total = float(sum(weights))
    u = uniform(purpose, seed, id_col)
    expr = F.lit(names[-1])
    edge = 0.0
    cases = []
    for w, name in zip(weights[:-1], names[:-1]):
        edge += w / total
        cases.append((edge, name))
    for edge, name in reversed(cases):
        expr = F.when(u < F.lit(edge), F.lit(name)).otherwise(expr)
    return df.withColumn(side, expr)


def spread_rows(df: DataFrame, partitions: int = 100, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Round-robin the rows over ``partitions`` partitions and persist them."""
    return df.repartition(partitions).persist(level)
