"""Five-star class split, imbalance ratio, undersampling and union.

Ratings are unbalanced (about two thirds are five stars).  ``balance`` keeps
every other rating and an independent 1/ratio share of the five-star rows,
where ``ratio = floor(majority / minority) + 1`` (1 when there is no minority).
The ratio is a one-row aggregate evaluated as a scalar subquery, so the
filter runs map-side over the whole table with no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.random import DEFAULT_SEED, uniform

MAJORITY, MINORITY = "majority", "minority"


def class_of(col: Column, majority: float = 5.0) -> Column:
    """'majority' for the majority value, 'minority' for any other non-null value.

    NaN is not equal to 5.0 and lands in minority; null lands in neither.
    """
    return F.when(col == F.lit(majority), F.lit(MAJORITY)).when(col.isNotNull(), F.lit(MINORITY))


def split_by_class(df: DataFrame, col: str = "overall", majority: float = 5.0):
    """Return (majority rows, minority rows); null ratings land in neither."""
    c = F.col(col)
    return df.filter(c == F.lit(majority)), df.filter((c != F.lit(majority)) & c.isNotNull())


def label_by_class(df: DataFrame, col: str = "overall", majority: float = 5.0, side: str = "side") -> DataFrame:
    """One pass: tag each row with its class and drop null ratings."""
    return df.withColumn(side, class_of(F.col(col), majority)).filter(F.col(side).isNotNull())


def combine(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    return a.unionByName(b)


def class_counts(df: DataFrame, col: str = "overall", majority: float = 5.0) -> DataFrame:
    """One row: majority_rows, minority_rows and the undersampling ratio."""
    c = F.col(col)
    counts = df.agg(
        F.count_if(c == F.lit(majority)).alias("majority_rows"),
        F.count_if((c != F.lit(majority)) & c.isNotNull()).alias("minority_rows"),
    )
    return counts.withColumn("ratio", ratio_expr("majority_rows", "minority_rows"))


def ratio_expr(major: str, minor: str) -> Column:
    """floor(major / minor) + 1 in exact integer arithmetic; 1 when minor is 0."""
    return F.when(F.col(minor) == 0, F.lit(1).cast("bigint")).otherwise(F.expr(f"`{major}` div `{minor}`") + 1)


def balance(
    df: DataFrame,
    id_col: str,
    col: str = "overall",
    majority: float = 5.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Keep every minority row and each majority row with probability 1/ratio.

    ``id_col`` identifies rows (copies must differ) so the draw is fixed per
    row whatever the partitioning.  Null ratings are dropped.
    """
    ratio = class_counts(df.select(col), col, majority).select("ratio").scalar()
    c = F.col(col)
    keep_major = (c == F.lit(majority)) & (uniform("balance", seed, id_col) < F.lit(1.0) / ratio)
    keep_minor = (c != F.lit(majority)) & c.isNotNull()
    return df.filter(keep_minor | keep_major)
