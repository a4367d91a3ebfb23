"""Passages that several documents share, found by content-defined chunking.

A rolling gear hash runs over the text, and a chunk ends wherever the hash is
the lowest among its neighbours.  The place depends on a few bytes around it
only, so text that is inserted or left out moves no boundary but those next to
it, and a shared passage is cut into the same chunks everywhere.  Text that
repeats one word is cut at each repeat.  Chunks are matched by digest; the
first document that has a chunk keeps it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored, text_bytes

# Bytes that the rolling hash depends on.
REACH = 16
# Places on either side that a chunk's end is compared with, so chunks have twice that many bytes on average.
NEIGHBOURS = 24
# Repeated chunks in a row must be this long to count as a passage.  Up to a
# chunk is lost at either end, so this finds passages of 50 words and more.
LEAST_BYTES = 140

GEAR = np.random.Generator(np.random.PCG64(20)).integers(0, 1 << 16, 256, dtype=np.uint16)


def chunk_ends(text: bytes) -> np.ndarray:
    """Where the chunks of ``text`` end.

    The gear hash shifts left by one bit and adds a value per byte, so a byte
    leaves its 16 bits after 16 steps; summing the shifted values of the last
    16 bytes gives the same hash at all places at once.
    """
    values = GEAR[np.frombuffer(text, np.uint8)]
    rolled = np.zeros(len(values), np.uint16)
    for back in range(min(REACH, len(values))):
        rolled[back:] += values[: len(values) - back] << np.uint16(back)
    # The lowest hash of ever wider windows, up to NEIGHBOURS on both sides.
    edge = np.full(NEIGHBOURS, np.iinfo(np.uint16).max, np.uint16)
    lowest, width, window = np.concatenate((edge, rolled, edge)), 1, 2 * NEIGHBOURS + 1
    while width < window:
        step = min(width, window - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    ends = np.flatnonzero(rolled == lowest) + 1
    return ends if len(ends) and ends[-1] == len(text) else np.append(ends, len(text))


def chunks(docs: DataFrame) -> DataFrame:
    """The chunks of every document: doc_id, nth, start, size (bytes) and digest.

    Equal chunks that follow each other are one row with their size in all.
    """

    def run(batches):
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text"))):
                if doc_id is None or not text:
                    continue
                ends = chunk_ends(text)
                starts = np.concatenate(([0], ends[:-1]))
                digests = np.fromiter((xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(starts, ends)), np.uint64, len(ends))
                new = np.flatnonzero(np.append(True, digests[1:] != digests[:-1]))
                starts, digests = starts[new], digests[new]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(starts), doc_id, np.int64)),
                        pa.array(np.arange(len(starts))),
                        pa.array(starts),
                        pa.array(np.diff(starts, append=len(text))),
                        pa.array(digests.view(np.int64)),
                    ],
                    ["doc_id", "nth", "start", "size", "digest"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, nth bigint, start bigint, size bigint, digest bigint"
    )


def repeated_passages(docs: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Passages that an earlier document, by id, has too, so that they can be cut out.

    Returns one row per passage: doc_id, start_byte and end_byte of the UTF-8
    text, and first_doc_id, the smallest id among the documents that its
    chunks were first seen in.  Documents without such a passage give no row,
    nor do null and empty texts and rows without an id.  Passages are found up
    to a chunk's length at either end; repeats within one document stay.
    """
    found = chunks(docs)
    first = found.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last")).filter("first_doc_id < last")
    repeated = found.join(first.drop("last"), "digest").filter("doc_id > first_doc_id")
    # Chunks of a document that follow each other without a gap are one passage.
    runs = repeated.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("nth", "start", "size", "first_doc_id"))).alias("chunks"))

    def passages(batches):
        for batch in batches:
            rows = []
            for doc_id, pieces in zip(batch.column("doc_id").to_pylist(), batch.column("chunks")):
                parts = [np.array(pieces.values.field(i)) for i in range(4)]
                cuts = np.flatnonzero(np.diff(parts[0]) > 1) + 1
                for nth, start, size, first_doc in zip(*(np.split(part, cuts) for part in parts)):
                    if size.sum() >= least_bytes:
                        rows.append((doc_id, int(start[0]), int(start[-1] + size[-1]), int(first_doc.min())))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(4)], names)

    names = ["doc_id", "start_byte", "end_byte", "first_doc_id"]
    return stored(runs.mapInArrow(passages, ", ".join(f"{name} bigint" for name in names)))
