"""Counting reports: rating histograms, balancing effect, cold starts, split sides.

Each report is a partial (map-side combined) aggregation, so a value that
holds a third of all rows costs no more than any other.  Totals used for
shares are scalar subqueries: computed once and inlined, with no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rating_distribution(df: DataFrame, col: str = "overall") -> DataFrame:
    """Rows per rating value (null and NaN each one group) and their share."""
    total = df.select(F.count("*")).scalar()
    return (
        df.groupBy(col)
        .agg(F.count("*").alias("count"))
        .withColumn("share", F.col("count").cast("double") / total.cast("double"))
    )


def balance_report(before: DataFrame, after: DataFrame, col: str = "overall") -> DataFrame:
    """Counts per rating value before and after balancing."""
    tagged = before.select(col, F.lit(True).alias("_before")).unionByName(
        after.select(col, F.lit(False).alias("_before"))
    )
    return tagged.groupBy(col).agg(
        F.count_if(F.col("_before")).alias("before"),
        F.count_if(~F.col("_before")).alias("after"),
    )


def cold_start_report(
    features: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    user_col: str = "reviewerID_index",
    item_col: str = "asin_index",
) -> DataFrame:
    """How much of a feature store a factor model cannot score.

    Per-index row counts are aggregated first (map-side combine), so the
    joins with the factor ids run over one row per index, not per rating.
    """
    users = features.groupBy(user_col).agg(F.count("*").alias("_n"))
    items = features.groupBy(item_col).agg(F.count("*").alias("_n"))
    uf = user_factors.select(F.col("id").alias(user_col), F.lit(True).alias("_trained"))
    itf = item_factors.select(F.col("id").alias(item_col), F.lit(True).alias("_trained"))
    u = users.join(uf, user_col, "left")
    i = items.join(itf, item_col, "left")
    user_side = u.agg(
        F.sum(F.when(F.col("_trained").isNull(), F.col("_n")).otherwise(0)).alias("cold_user_rows"),
        F.count_if(F.col("_trained").isNull()).alias("cold_users"),
        F.count_if(F.col("_trained").isNotNull()).alias("trained_users"),
    )
    item_side = i.agg(
        F.sum(F.when(F.col("_trained").isNull(), F.col("_n")).otherwise(0)).alias("cold_item_rows"),
        F.count_if(F.col("_trained").isNull()).alias("cold_items"),
        F.count_if(F.col("_trained").isNotNull()).alias("trained_items"),
    )
    # Rows with either side cold need the pair; count them from the rows
    # whose user is trained but item is cold, plus all rows of cold users.
    cold_users = u.filter(F.col("_trained").isNull()).select(user_col)
    cold_items = i.filter(F.col("_trained").isNull()).select(item_col)
    either = (
        features.select(user_col, item_col)
        .join(cold_users.withColumn("_cu", F.lit(True)), user_col, "left")
        .join(cold_items.withColumn("_ci", F.lit(True)), item_col, "left")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("_cu").isNotNull() | F.col("_ci").isNotNull()).alias("cold_rows"),
        )
    )
    out = either.select(
        "rows",
        user_side.select("cold_user_rows").scalar().cast("bigint").alias("cold_user_rows"),
        item_side.select("cold_item_rows").scalar().cast("bigint").alias("cold_item_rows"),
        "cold_rows",
        user_side.select("cold_users").scalar().alias("cold_users"),
        item_side.select("cold_items").scalar().alias("cold_items"),
        user_side.select("trained_users").scalar().alias("trained_users"),
        item_side.select("trained_items").scalar().alias("trained_items"),
    )
    return out.fillna(0)


def split_sides(
    sides: DataFrame,
    side_col: str = "side",
    user_col: str = "reviewerID_index",
    item_col: str = "asin_index",
    train: str = "train",
    test: str = "test",
) -> DataFrame:
    """Per side: rows, distinct users/items, and test-only users/items."""
    per_user = sides.groupBy(user_col).agg(
        F.count_if(F.col(side_col) == train).alias("_tr"), F.count_if(F.col(side_col) == test).alias("_te")
    )
    per_item = sides.groupBy(item_col).agg(
        F.count_if(F.col(side_col) == train).alias("_tr"), F.count_if(F.col(side_col) == test).alias("_te")
    )

    u = per_user.agg(
        F.count_if(F.col("_tr") > 0).alias("train_users"),
        F.count_if(F.col("_te") > 0).alias("test_users"),
        F.count_if((F.col("_te") > 0) & (F.col("_tr") == 0)).alias("test_only_users"),
    )
    i = per_item.agg(
        F.count_if(F.col("_tr") > 0).alias("train_items"),
        F.count_if(F.col("_te") > 0).alias("test_items"),
        F.count_if((F.col("_te") > 0) & (F.col("_tr") == 0)).alias("test_only_items"),
    )
    rows = sides.agg(
        F.count_if(F.col(side_col) == train).alias("train_rows"),
        F.count_if(F.col(side_col) == test).alias("test_rows"),
    )
    zero = F.lit(0).cast("bigint")
    train_row = rows.select(
        F.lit(train).alias("side"),
        F.col("train_rows").alias("rows"),
        u.select("train_users").scalar().alias("users"),
        i.select("train_items").scalar().alias("items"),
        zero.alias("test_only_users"),
        zero.alias("test_only_items"),
    )
    test_row = rows.select(
        F.lit(test).alias("side"),
        F.col("test_rows").alias("rows"),
        u.select("test_users").scalar().alias("users"),
        i.select("test_items").scalar().alias("items"),
        u.select("test_only_users").scalar().alias("test_only_users"),
        i.select("test_only_items").scalar().alias("test_only_items"),
    )
    return train_row.unionByName(test_row)
