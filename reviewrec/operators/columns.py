"""Projections, renames and casts over reviews and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import RATING_COLUMNS, REVIEW_COLUMNS


def review_columns(df: DataFrame) -> DataFrame:
    """The eleven review fields in the store's fixed order."""
    return df.select(*REVIEW_COLUMNS)


def require_fields(df: DataFrame, cols=RATING_COLUMNS) -> DataFrame:
    """Rows where every column in ``cols`` is non-null, projected to ``cols``.

    A missing field and an explicit null are the same; NaN ratings and empty
    strings are not null and are kept.  The filter is a plain predicate, so it
    reaches the Parquet scan as ``IsNotNull`` pushdown.
    """
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond).select(*cols)


def with_item(df: DataFrame, item_col: str = "asin") -> DataFrame:
    """Reviews that carry a product id, all columns kept."""
    return df.filter(F.col(item_col).isNotNull())


def to_ratings(df: DataFrame) -> DataFrame:
    """Project to the rating triple (asin, reviewerID, overall)."""
    return df.select(*RATING_COLUMNS)


def rename_style_fields(
    df: DataFrame,
    columns: dict[str, str] | None = None,
    map_keys: dict[str, str] | None = None,
    map_col: str = "style",
) -> DataFrame:
    """Rename columns and map keys; fail on any collision.

    By default ``style`` becomes ``_style`` and the map key ``style name``
    becomes ``style_name``.  Every rename given is applied.  A column rename
    onto an existing column raises at once; a map that holds both the old and
    the new key makes the job fail when it runs, whatever Spark's own policy
    for duplicate keys is.
    """
    columns = {"style": "_style"} if columns is None else dict(columns)
    map_keys = {"style name": "style_name"} if map_keys is None else dict(map_keys)
    for old, new in columns.items():
        if old not in df.columns:
            raise ValueError(f"no column {old!r} to rename")
        if new in df.columns:
            raise ValueError(f"cannot rename {old!r}: column {new!r} already exists")
    out = df
    if map_keys:
        def rename_key(k, _v):
            expr = k
            for old, new in map_keys.items():
                expr = F.when(k == F.lit(old), F.lit(new)).otherwise(expr)
            return expr

        both = F.lit(False)
        for old, new in map_keys.items():
            both = both | (F.map_contains_key(map_col, old) & F.map_contains_key(map_col, new))
        clash = F.raise_error(F.lit(f"{map_col} holds a key and its new name: {map_keys}"))
        renamed = F.transform_keys(F.col(map_col), rename_key)
        out = out.withColumn(map_col, F.when(both, clash.cast("map<string,string>")).otherwise(renamed))
    return out.withColumnsRenamed(columns)


def cast_features(df: DataFrame, cols=("overall",)) -> DataFrame:
    """Cast ratings (and any other given columns) to int by truncation.

    4.9 gives 4 and -4.9 gives -4; null, NaN and values outside the int range
    give null, and the job never fails on a value.
    """
    return df.withColumns({c: F.col(c).try_cast("int") for c in cols})


# Review times from here on are milliseconds; as seconds they would lie in the year 5138.
MILLISECONDS_FROM = 100_000_000_000


def latest_ratings(reviews: DataFrame) -> DataFrame:
    """One row per product and reviewer: the latest overall, its time in seconds, and whether there were different ones.

    Of ratings at the same time the highest counts; one without a time is the
    earliest.  Rows without a product, a reviewer or a rating are left out.
    """
    time = F.col("unixReviewTime")
    seconds = F.when(time >= MILLISECONDS_FROM, F.expr("unixReviewTime div 1000")).otherwise(time)
    rated = reviews.filter("asin is not null and reviewerID is not null and overall is not null and not isnan(overall)")
    # Structs are ordered field by field, nulls first.
    latest = F.max(F.struct(seconds.alias("unixReviewTime"), "overall")).alias("latest")
    return rated.groupBy("asin", "reviewerID").agg(latest, (F.min("overall") != F.max("overall")).alias("changed")).select(
        "asin", "reviewerID", "latest.overall", "latest.unixReviewTime", "changed"
    )
