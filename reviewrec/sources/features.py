"""The feature store: encoded ratings kept so indices can be decoded later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..schema import FEATURE_COLUMNS, RATING_COLUMNS, REVIEW_ID
from .store import Store, read, write


DOCUMENT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType() if name in RATING_COLUMNS[:2] else T.IntegerType()) for name in FEATURE_COLUMNS]
)


def write_features(df: DataFrame, store: Store, mode: str = "errorifexists") -> None:
    """Store the five feature columns (and the review id when present); fail if the store exists unless appending."""
    extra = [REVIEW_ID] if REVIEW_ID in df.columns else []
    write(df.select(*FEATURE_COLUMNS, *extra), store, mode)


def write_documents(df: DataFrame, store: Store) -> None:
    """Store one document per feature row, in the store's own format; fail if the store exists."""
    write(df.select(*FEATURE_COLUMNS), store)


def read_documents(spark: SparkSession, store: Store) -> DataFrame:
    """Feature rows kept as documents: ids as text, the other fields as integers."""
    return read(spark, store, DOCUMENT_SCHEMA).select(*FEATURE_COLUMNS)


def read_features(spark: SparkSession, store: Store) -> DataFrame:
    return read(spark, store).select(*FEATURE_COLUMNS)
