"""Distributed row numbering in a total order.

``index_in_order`` gives the rows of a DataFrame the indices 0..n-1 in a
given total order without a global window (which would run in one task).
The rows are range-partitioned on the order and sorted within partitions;
each row gets its position inside its partition; a table of partition sizes
(one row per partition, so its size is bounded by the partition count)
gives each partition its starting offset.  The numbered rows are
checkpointed to the shared folder first, so the positions and the sizes are
read from the same materialised data even if an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import ensure_checkpointing

_PART, _MONO, _SIZE, _START = "_rank_part", "_rank_mono", "_rank_size", "_rank_start"


def index_in_order(
    df: DataFrame,
    order: list[Column],
    index_col: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``index_col`` (bigint, 0-based) following ``order``.

    ``order`` must be a total order (end it with a unique column) so that
    the numbering is fully determined by the data.  Without ``partitions``
    the range shuffle uses the session's partition count and adaptive
    execution may merge neighbouring ranges when they are small; merged
    ranges stay contiguous and in order, so the numbering is unchanged.
    """
    spark = df.sparkSession
    ensure_checkpointing(spark)
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    numbered = (
        ranged
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_MONO))
        .checkpoint(eager=True)
    )
    # Position inside the partition: the id carries the partition in its
    # upper 31 bits and the record number in the lower 33.
    pos = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    sizes = numbered.groupBy(_PART).agg(F.count("*").alias(_SIZE))
    starts = sizes.select(
        _PART,
        (F.sum(_SIZE).over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))).alias(_START),
    ).fillna(0, subset=[_START])
    return (
        numbered.join(F.broadcast(starts), _PART)
        .withColumn(index_col, F.col(_START) + pos)
        .drop(_PART, _MONO, _START)
    )
