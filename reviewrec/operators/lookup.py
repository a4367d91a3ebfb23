"""Lookups between ids and indices through a feature store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .dictionary import dictionary_from_store, index_to_id
from .joins import hot_keys, split_join


def resolve_users(users: DataFrame, features: DataFrame, user_col: str = "user_id") -> DataFrame:
    """(user_id, user_idx): each requested id's index in the store, or null.

    Ids are compared exactly; ids differing only in case or spaces differ.
    """
    table = dictionary_from_store(features, "reviewerID", "reviewerID_index").select(
        F.col("reviewerID").alias(user_col), F.col("reviewerID_index").cast("bigint").alias("user_idx")
    )
    return users.join(table, user_col, "left")


def features_for_items(features: DataFrame, items: DataFrame, item_col: str = "asin_index") -> DataFrame:
    """(asin_index, asin) for every feature row whose index is in ``items``, repeats kept.

    ``items`` holds one column ``item_col``; hot products are matched map-side.
    """
    keys = items.select(item_col).distinct()
    rows = features.select(item_col, "asin")
    return split_join(rows, keys, item_col, "left_semi", hot_keys(rows, item_col))


def decode_items(item_ids: DataFrame, features: DataFrame, id_col: str = "item_idx") -> DataFrame:
    """(item_idx, item_id) for each index that has a feature row."""
    table = index_to_id(features, "asin", "asin_index").select(
        F.col("asin_index").cast("bigint").alias(id_col), F.col("asin").alias("item_id")
    )
    return item_ids.select(F.col(id_col).cast("bigint").alias(id_col)).distinct().join(table, id_col, "inner")
