"""Stores: a Spark data source format, a location and its options.

The review store, the feature store and samples are all stores.  Parquet is
the default; any format with a Spark connector on the classpath (a document
database, a table format) is used the same way, through
``DataFrameWriter.format(...)`` / ``DataFrameReader.format(...)``, so filters
and column selections reach the source through Catalyst.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Store:
    path: str
    format: str = "parquet"
    options: dict = field(default_factory=dict)


def write(df: DataFrame, store: Store, mode: str = "errorifexists") -> None:
    """Write ``df`` to ``store``; by default fail if it already holds data."""
    df.write.format(store.format).options(**store.options).mode(mode).save(store.path)


def read(spark: SparkSession, store: Store, schema: StructType | None = None) -> DataFrame:
    """Scan ``store`` lazily; filters and projections are pushed to the source."""
    reader = spark.read.format(store.format).options(**store.options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(store.path)
