"""Id dictionaries: fitting, encoding, and checking a feature store.

A dictionary maps each distinct id (string, compared exactly) to a dense
integer index: the most frequent id gets 0, ties go to the smaller id in
binary (code point) order.  It is the same assignment as MLlib's
``StringIndexer`` with ``frequencyDesc`` ordering, computed with a partial
count and a distributed numbering instead of collecting labels on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import hot_keys_from_counts, split_join
from .ranking import index_in_order


def fit_dictionary(df: DataFrame, col: str, id_name: str, idx_name: str, rows_name: str = "rows") -> DataFrame:
    """One row per distinct ``col``: (id_name, rows_name, idx_name int)."""
    counts = df.groupBy(col).agg(F.count("*").alias(rows_name))
    indexed = index_in_order(counts, [F.col(rows_name).desc(), F.col(col).asc()], idx_name)
    return indexed.select(
        F.col(col).alias(id_name), F.col(rows_name), F.col(idx_name).cast("int").alias(idx_name)
    )


def extend_dictionary(known: DataFrame, df: DataFrame, col: str, id_name: str, idx_name: str) -> DataFrame:
    """The ids of ``df[col]`` with their indices: known ones keep theirs, new ones follow after the largest.

    ``known`` has the columns ``col`` and ``idx_name``, one row per id.  New ids
    are numbered as ``fit_dictionary`` does, most frequent first.  Returns
    id_name, rows (in ``df``), idx_name (bigint) and whether the id is ``new``.
    """
    counts = df.groupBy(col).agg(F.count("*").alias("rows")).join(known.select(col, idx_name), col, "left")
    last = known.agg(F.coalesce(F.max(idx_name), F.lit(-1))).first()[0]
    fresh = index_in_order(counts.filter(F.col(idx_name).isNull()).select(col, "rows"), [F.col("rows").desc(), F.col(col).asc()], "_nth")
    return (
        counts.filter(F.col(idx_name).isNotNull()).select(F.col(col).alias(id_name), "rows", F.col(idx_name).cast("bigint").alias(idx_name), F.lit(False).alias("new"))
        .unionByName(fresh.select(F.col(col).alias(id_name), "rows", (F.col("_nth") + last + 1).alias(idx_name), F.lit(True).alias("new")))
    )


def encode(
    df: DataFrame,
    col: str,
    dictionary: DataFrame,
    id_name: str,
    idx_name: str,
    out_col: str,
    on_unknown: str = "error",
    rows_name: str | None = "rows",
) -> DataFrame:
    """Add ``out_col`` = the dictionary index of ``df[col]``.

    With ``on_unknown='error'`` a null or unseen id makes the job fail;
    with ``'keep'`` it gets a null index.  When the dictionary carries row
    counts, ids holding a large share of rows are joined map-side.
    """
    table = dictionary.select(F.col(id_name).alias(col), F.col(idx_name).alias(out_col))
    hot = None
    if rows_name and rows_name in dictionary.columns:
        hot = hot_keys_from_counts(dictionary.withColumnRenamed(id_name, col), col, rows_name)
    out = split_join(df, table, col, "left", hot)
    if on_unknown == "error":
        out = out.withColumn(
            out_col,
            F.when(F.col(out_col).isNotNull(), F.col(out_col)).otherwise(
                F.raise_error(F.concat(F.lit(f"{col} has no dictionary index: "), F.coalesce(F.col(col), F.lit("null"))))
            ),
        )
    elif on_unknown != "keep":
        raise ValueError("on_unknown must be 'error' or 'keep'")
    return out


def dictionary_from_store(features: DataFrame, id_col: str, idx_col: str) -> DataFrame:
    """(id, idx) pairs of a feature store, one row per id.

    The store maps each id to one index; should it hold several, the
    smallest wins, so lookups never duplicate rows.
    """
    return features.groupBy(id_col).agg(F.min(idx_col).alias(idx_col))


def index_to_id(features: DataFrame, id_col: str, idx_col: str) -> DataFrame:
    """(idx, id) pairs of a feature store, one row per index."""
    return features.groupBy(idx_col).agg(F.min(id_col).alias(id_col))


def check_dictionary(features: DataFrame, kind: str, id_col: str, idx_col: str) -> DataFrame:
    """Violations of the one-to-one id/index mapping for one kind of id."""
    pairs = features.select(id_col, idx_col).distinct()
    many_idx = (
        pairs.groupBy(id_col)
        .agg(F.count("*").alias("variants"))
        .filter(F.col("variants") > 1)
        .select(F.lit("id_with_many_indices").alias("problem"), F.col(id_col).cast("string").alias("value"), "variants")
    )
    many_ids = (
        pairs.groupBy(idx_col)
        .agg(F.count("*").alias("variants"))
        .filter(F.col("variants") > 1)
        .select(F.lit("index_with_many_ids").alias("problem"), F.col(idx_col).cast("string").alias("value"), "variants")
    )
    return many_idx.unionByName(many_ids).select(F.lit(kind).alias("kind"), "problem", "value", "variants")
