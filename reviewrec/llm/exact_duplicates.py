"""Exact duplicates by sorting the corpus on its normalised text.

Sampled splitters divide the documents into ranges of normalised content,
each range is sorted (spilling to disk as needed), and equal texts, which are
now neighbours, are compared in full.  A text that is copied very often would
fill one range, so texts that are frequent in a sample are dealt over several
ranges and their partial groups are merged afterwards; the sample decides
only how the work is spread, never the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import lower_ascii, stored

# Rows looked at to find texts that are copied very often.
SAMPLE_ROWS = 200_000
# A text seen this often in the sample is dealt over several ranges.
FREQUENT = 8
# Leading characters that the range splitters hold; the rest of the order
# comes from a hash, so splitters stay small however long the texts are.
PREFIX = 24


def exact_duplicates(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z.

    Returns one row per input row: doc_id, keep_id (the id that stays, the
    largest or the smallest of the group), group_size, kept and text_sha256
    (of the normalised text).  A null text counts as empty.  Of repeated rows
    with the same id every one is returned and counted.  Rows without an id
    count in the group but are never the one that stays while another has an
    id.  An empty table gives an empty result.
    """
    best = {"largest": F.max, "smallest": F.min}[keep]
    rows = docs.select("doc_id", lower_ascii(F.coalesce(F.col("text"), F.lit(""))).alias("text"))

    total = docs.count()
    fraction = min(1.0, SAMPLE_ROWS / max(total, 1))
    # At most SAMPLE_ROWS / FREQUENT texts can be frequent, which bounds the
    # broadcast to a few hundred kilobytes.
    frequent = (
        (rows.sample(fraction, seed=1) if fraction < 1 else rows)
        .groupBy(F.xxhash64("text").alias("content"))
        .agg(F.count("*").alias("seen"))
        .filter(F.col("seen") >= FREQUENT)
        .select("content", F.ceil(F.col("seen") / (FREQUENT * fraction)).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1)))
    order = ["prefix", "content", "part", "text"]
    ranges = (
        rows.withColumn("content", F.xxhash64("text"))
        .join(F.broadcast(frequent), "content", "left")
        .select("doc_id", "text", "content", F.substring("text", 1, PREFIX).alias("prefix"), part.alias("part"),
                F.col("parts").isNotNull().alias("divided"))
        .repartitionByRange("prefix", "content", "part")
        .sortWithinPartitions(*order)
    )
    equal = Window.partitionBy(*order)
    found = stored(
        ranges.select(
            "doc_id",
            best("doc_id").over(equal).alias("part_keep"),
            F.count("*").over(equal).alias("part_size"),
            F.sha2("text", 256).alias("text_sha256"),
            "part",
            "divided",
        )
    )
    merged = (
        found.filter("divided")
        .groupBy("text_sha256", "part")
        .agg(best("part_keep").alias("part_keep"), F.first("part_size").alias("part_size"))
        .groupBy("text_sha256")
        .agg(best("part_keep").alias("keep_id"), F.sum("part_size").alias("group_size"))
    )
    whole = found.filter(~F.col("divided")).select(
        "doc_id", F.col("part_keep").alias("keep_id"), F.col("part_size").alias("group_size"), "text_sha256"
    )
    divided = found.filter("divided").select("doc_id", "text_sha256").join(merged, "text_sha256")
    return whole.unionByName(divided).select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"), "text_sha256"
    )
