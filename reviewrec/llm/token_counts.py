"""Token counts with a cache that is addressed by content.

The cache holds one count per distinct text and tokenizer version, both named
by their SHA-256 digests.  Documents are joined to it; only texts that it
lacks are encoded, each of them once however often it occurs, and their
counts are appended.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import new_location
from .common import stored
from .pieces import PieceEncoder, tokenizer_json

CACHE_SCHEMA = "content binary, tokenizer binary, n_tokens bigint"


def token_counts(docs: DataFrame, tokenizer_path: str, cache: str | None = None) -> DataFrame:
    """Count the tokens of every document, encoding only texts not seen before.

    ``tokenizer_path`` is a file of the tokenizers library; no begin, end or
    other special tokens are added.  ``cache`` is the folder of the cache,
    which is created when missing; without one a new cache is started in the
    shared folder.  Returns one row per document: doc_id, n_bytes (of the
    UTF-8 text) and n_tokens.  Null and empty texts have no tokens.  Jobs that
    fill the same cache at once may store a count twice, which does no harm.
    """
    spark = docs.sparkSession
    definition = tokenizer_json(tokenizer_path)
    version = F.lit(hashlib.sha256(definition.encode()).digest())
    cache = cache or new_location(spark, "token-counts")

    text = F.coalesce(F.col("text"), F.lit(""))
    content = F.unhex(F.sha2(text, 256)).alias("content")
    rows = stored(docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), content))

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    known = spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == version)
    # One document stands for each text that has no count yet.
    missing = (
        rows.join(known, "content", "left_anti").groupBy("content").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "content")
    )
    texts = docs.select("doc_id", text.alias("text"), content).join(missing, ["doc_id", "content"], "left_semi")

    def count(batches):
        encoder = PieceEncoder.shared(definition)
        for batch in batches:
            counts = encoder.counts(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(counts, pa.int64())], ["content", "n_tokens"])

    counted = texts.select("content", "text").mapInArrow(count, "content binary, n_tokens bigint")
    counted.select("content", version.alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)

    known = spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == version)
    counts = known.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    return rows.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")
