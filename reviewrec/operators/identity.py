"""Row ids that come from what a row holds, not from where it is stored.

A table that is copied to another folder or written to other files keeps its
ids, so seeded draws on them give the same rows.  Rows with equal content are
numbered; they can stand for each other, so it doesn't matter which one gets
which number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from ..config import new_location
from ..tables import ROW_ID
from .ranking import index_in_order

# Second and later copies whose numbers are broadcast (about 100 bytes each); with more of them, whole rows are shuffled.
MAX_BROADCAST_COPIES = 5_000_000

_CONTENT, _NTH, _FIRST, _COPY = "_content", "_nth", "_first", "_copy"


def content_digest(df: DataFrame, columns: list[str]) -> Column:
    """A 128-bit digest, as hex, of the values in ``columns``."""
    values = []
    for name in columns:
        is_map = isinstance(df.schema[name].dataType, MapType)
        # Hashing skips nulls, so where they stand is hashed as well.
        values += [F.array_sort(F.map_entries(name)) if is_map else F.col(name), F.isnull(name)]
    return F.concat(*(F.hex(F.xxhash64(F.lit(half), *values)) for half in (1, 2)))


def with_content_id(df: DataFrame, id_col: str = ROW_ID) -> DataFrame:
    """Replace the unique positions in ``id_col`` by '<content digest>:<copy number>'.

    Select the columns that the job returns first: only they are read.  Just
    digests and positions are shuffled.  The numbers of second and later
    copies are written to the shared folder and broadcast up to
    ``MAX_BROADCAST_COPIES``, so the rows themselves stay where they are.
    """
    spark = df.sparkSession
    rows = df.withColumn(_CONTENT, content_digest(df, [c for c in df.columns if c != id_col]))
    places = rows.select(_CONTENT, id_col)
    repeated = places.groupBy(_CONTENT).count().filter("count > 1").select(_CONTENT)
    numbered = index_in_order(places.join(repeated, _CONTENT), [F.col(_CONTENT), F.col(id_col)], _NTH)
    first = numbered.groupBy(_CONTENT).agg(F.min(_NTH).alias(_FIRST))
    path = new_location(spark, "repeated-rows")
    numbered.join(first, _CONTENT).select(id_col, (F.col(_NTH) - F.col(_FIRST)).alias(_COPY)).filter(F.col(_COPY) > 0).write.parquet(path)
    copies = spark.read.parquet(path)
    if copies.count() <= MAX_BROADCAST_COPIES:
        copies = F.broadcast(copies)
    copy = F.coalesce(F.col(_COPY), F.lit(0)).cast("string")
    return (
        rows.join(copies, id_col, "left")
        .withColumn(id_col, F.concat_ws(":", _CONTENT, copy))
        .select(*df.columns)
    )
