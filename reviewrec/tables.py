"""Loading the engine's tables from a folder of Parquet files.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.
``read`` can attach a stable row identity taken from the file metadata (a
hash of the file's path and the row's position in the file).  It costs no
shuffle and no data read, is the same however Spark splits the files into
partitions, is unique even when files in different sub-folders share a name,
and tells apart rows that are exact copies.  It changes when the table is
copied; ``operators.identity`` turns it into an id that doesn't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_ID = "_row_id"


def path_of(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """A path for streaming reads of table ``name``.

    The file stream source needs a folder or a glob; the one-character class
    makes a glob that matches exactly the table's file or folder.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read(spark: SparkSession, tables_dir: str, name: str, row_id: bool = False) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; optionally add ``_row_id``."""
    df = spark.read.parquet(path_of(tables_dir, name))
    if row_id:
        df = with_file_row_id(df)
    return df


def with_file_row_id(df: DataFrame) -> DataFrame:
    """Add ``_row_id`` = '<hash of file path>:<row index>' to a file-backed DataFrame.

    Must be applied to the scan itself, before any other projection.
    """
    return df.select(
        "*",
        F.concat_ws(
            ":", F.hex(F.xxhash64(F.col("_metadata.file_path"))), F.col("_metadata.row_index").cast("string")
        ).alias(ROW_ID),
    )
