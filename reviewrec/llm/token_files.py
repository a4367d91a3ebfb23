"""Token ids of a corpus in compressed files that can be searched.

Documents are sorted, by id unless another order is given, encoded and packed into blocks; every row of the
Parquet output is one block: the documents in it with their lengths, and the
bit-planes of a wavelet matrix over their tokens.  A block can be read whole,
or asked for single tokens, counts and places of occurrence (``wavelet``).
Spark's writer commits the files, so a lost executor leaves no partial ones.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .pieces import PieceEncoder, tokenizer_json
from .wavelet import WaveletMatrix

# A block is closed once it has this many tokens; a longer document fills one alone.
BLOCK_TOKENS = 1 << 20
BLOCK_SCHEMA = "part bigint, block bigint, doc_ids array<bigint>, lengths array<bigint>, n_tokens bigint, planes array<binary>"


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 0, order: Column | None = None) -> None:
    """Encode every document and write the ids, by ascending ``order``, to ``path``.

    No special tokens are added but ``end_id`` after each document, so null
    and empty texts have that one id.  ``order`` is doc_id if not given: rows
    that repeat one then stand next to each other, ordered by text, and rows
    without an id come first.
    """
    definition = tokenizer_json(tokenizer_path)

    def pack(batches):
        encoder = PieceEncoder.shared(definition)
        part, block = TaskContext.get().partitionId(), 0
        ids, tokens, size = [], [], 0

        def row():
            lengths = [len(t) for t in tokens]
            planes = WaveletMatrix.pack(np.concatenate(tokens))
            return pa.RecordBatch.from_pylist(
                [{"part": part, "block": block, "doc_ids": ids, "lengths": lengths, "n_tokens": size, "planes": planes}], schema
            )

        for batch in batches:
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                ids.append(doc_id)
                tokens.append(np.append(found, np.uint32(end_id)))
                size += len(tokens[-1])
                if size >= BLOCK_TOKENS:
                    yield row()
                    block, ids, tokens, size = block + 1, [], [], 0
        if ids:
            yield row()

    schema = pa.schema(
        {"part": pa.int64(), "block": pa.int64(), "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()),
         "n_tokens": pa.int64(), "planes": pa.list_(pa.binary())}
    )
    doc_id = F.col("doc_id").cast("bigint")
    placed = docs.select(doc_id.alias("doc_id"), "text", (doc_id if order is None else order).alias("place"))
    ordered = placed.repartitionByRange("place").sortWithinPartitions("place", "doc_id", "text").drop("place")
    ordered.mapInArrow(pack, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    checksum of the document's ids as little-endian 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)

    def unpack(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                part, block, ids, lengths, size, planes = (column[row].as_py() for column in batch.columns)
                tokens = WaveletMatrix(size, planes).unpack().astype("<u4")
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(tokens[end - n : end].tobytes()) for n, end in zip(lengths, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(ids), pa.int64()), pa.array([block] * len(ids), pa.int64()), pa.array(ids, pa.int64()),
                     pa.array(ends - lengths, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                    ["part", "block", "doc_id", "offset", "n_tokens", "ids_crc32"],
                )

    found = blocks.mapInArrow(
        unpack, "part bigint, block bigint, doc_id bigint, offset bigint, n_tokens bigint, ids_crc32 bigint"
    )
    earlier = (Window.unboundedPreceding, -1)
    sizes = blocks.select("part", "block", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("part_start")
    )
    starts = sizes.select(
        "part", "block",
        F.coalesce(F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block").rowsBetween(*earlier)), F.lit(0)).alias("block_start"),
    ).join(parts, "part")
    return found.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("part_start") + F.col("block_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )
