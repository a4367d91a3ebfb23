"""How quality filters interact when they are applied one after another.

Which filter removes a document depends on their order.  So documents are
counted once by the set of filters that they fail, which gives each part of
the corpus a table with two places (pass, fail) along one axis per filter.
Every figure for every order is a sum over part of that table: along each
axis it takes what passes, what fails, or all.
"""

from __future__ import annotations

import hashlib
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored, text_bytes

FILTERS = "ABCDE"
LEAST_WORDS = 200
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
# Bytes that continue a character of UTF-8.
CONTINUATION = bytes(range(0x80, 0xC0))

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
RESULT = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
)


def text_failures(text: bytes) -> int:
    """The filters A to D that a text fails, as bits: too short, repetitive, many capitals, symbols."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    characters = len(text.translate(None, CONTINUATION))
    return (
        (len(words) < LEAST_WORDS)
        | (100 * len(set(words)) < 50 * len(words)) << 1
        | (100 * capitals > 2 * characters) << 2
        | (len(text) != len(text.translate(None, SYMBOLS))) << 3
    )


def _examined(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, part, digest of its text and the filters A to D that it fails."""

    def run(batches):
        for batch in batches:
            texts = text_bytes(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("part"),
                    pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary()),
                    pa.array(map(text_failures, texts), pa.int32()),
                ],
                ["doc_id", "part", "digest", "fails"],
            )

    part = F.coalesce("source", F.lit("")).alias("part")
    return docs.select(F.col("doc_id").cast("bigint"), part, "text").mapInArrow(run, "doc_id bigint, part string, digest binary, fails int")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part and set of failed filters: part, fails (bits from A on), docs, good, toxic.

    Of the documents with one text, all but those with the smallest doc_id fail
    the last filter; that is decided from a count per text, without looking up
    each document's copies.
    """
    marks = labels.filter("doc_id is not null").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    # Documents without an id have no label; the second key spreads them over the tasks.
    spread = F.when(F.col("doc_id").isNull(), F.xxhash64("digest")).otherwise(F.lit(0))
    rows = _examined(docs).withColumn("spread", spread).join(marks.withColumn("spread", F.lit(0).cast("bigint")), ["doc_id", "spread"], "left")
    kind = [F.coalesce(name, F.lit(False)).alias(name) for name in ("good", "toxic")]
    # One row per id and text, as a rule with a single kind of document in it.
    texts = stored(
        rows.groupBy("doc_id", "spread", "digest", "fails", "part", *kind).agg(F.count("*").alias("docs"))
        .groupBy("doc_id", "spread", "digest", "fails").agg(F.collect_list(F.struct("part", "good", "toxic", "docs")).alias("kinds"))
    )
    first = (
        texts.filter("doc_id is not null").groupBy("digest").agg(F.min_by(F.struct("fails", "kinds"), "doc_id").alias("first")).select("first.*")
        .unionByName(texts.filter("doc_id is null").select("fails", "kinds"))
    )
    # All documents count as copies; the first ones are then moved to those that aren't.
    copied = F.col("fails") + (1 << FILTERS.index("E"))
    moves = (
        texts.select(copied.alias("fails"), "kinds", F.lit(1).alias("sign"))
        .unionByName(first.select(copied.alias("fails"), "kinds", F.lit(-1).alias("sign")))
        .unionByName(first.select("fails", "kinds", F.lit(1).alias("sign")))
    )
    moves = moves.select("fails", "sign", F.inline("kinds")).withColumn("docs", F.col("docs") * F.col("sign"))
    return moves.groupBy("part", "fails").agg(
        F.sum("docs").alias("docs"),
        F.sum(F.when(F.col("good"), F.col("docs")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("docs")).otherwise(0)).alias("toxic"),
    )


def contract(counts: np.ndarray, selections: np.ndarray) -> np.ndarray:
    """Sums over part of each table of counts.

    ``counts`` has one table per row, with an axis of two places per filter;
    ``selections`` says for each figure and each axis what counts: PASS, FAIL
    or ALL.  Returns one row per table and one column per figure.
    """
    return np.einsum("pabcde,sa,sb,sc,sd,se->ps", counts, *selections.transpose(1, 0, 2), optimize=True)


def audit_orders(docs: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
    """All figures of each table of counts for every order and step, orders by name: (tables, 120, 5) arrays."""
    orders = np.array(list(permutations(range(len(FILTERS)))))
    places = np.array(ALL)[None, None, None, :].repeat(len(orders), 0).repeat(len(FILTERS), 1).repeat(len(FILTERS), 2)
    kept, removed = places.copy(), places.copy()
    for step in range(len(FILTERS)):
        for earlier in range(step + 1):
            kept[np.arange(len(orders)), step, orders[:, earlier]] = PASS
        removed[:, step] = kept[:, step]
        removed[np.arange(len(orders)), step, orders[:, step]] = FAIL
    fails = np.array([[FAIL if a == f else ALL for a in range(len(FILTERS))] for f in range(len(FILTERS))])
    alone = np.array([[FAIL if a == f else PASS for a in range(len(FILTERS))] for f in range(len(FILTERS))])

    def per_step(counts, selections):
        return contract(counts, selections.reshape(-1, len(FILTERS), 2)).reshape(len(counts), *orders.shape)

    lost = per_step(docs, removed)
    credit = np.stack([lost[:, orders == f].sum(axis=1) for f in range(len(FILTERS))], axis=1)
    return {
        "kept": per_step(docs, kept),
        "removed": lost,
        "redundant": contract(docs, fails)[:, orders] - lost,
        "unique_fails": contract(docs, alone)[:, orders],
        "good_lost": per_step(good, removed),
        "toxic_lost": per_step(toxic, removed),
        "shapley": credit[:, orders],
    }


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five filters removes in every part of the corpus, for all orders of applying them.

    A document (doc_id, text, source) fails filter A with fewer than 200 words,
    B if under half of its words are distinct, C if over 2% of its characters
    are A-Z, D with any of ``#$%&*|`` and E if a smaller doc_id has the same
    text anywhere in the corpus.  Words stand between white space.

    Returns one row per part (source; null and empty are one part), order (such
    as 'ACBED') and step from 1, about the filter at that step: documents kept
    after it and removed by it; redundant, those that fail it but are gone
    already; unique_fails, those that fail no other filter; good_lost and
    toxic_lost, the removed ones that ``labels`` (doc_id, quality, toxic) marks;
    and shapley, what the filter removes summed over all orders.

    A null text is empty.  A document without an id is no copy, makes none and
    has no label; rows with one id and text count each and don't make each
    other copies.  Without documents there are no parts.
    """
    parts = failure_counts(docs, labels).groupBy("part").agg(F.collect_list(F.struct("fails", "docs", "good", "toxic")).alias("counts"))
    names = ["".join(order) for order in permutations(FILTERS)]

    def run(batches):
        for batch in batches:
            # Bit 0 is filter A, so the axes of the reshaped table come out last filter first.
            tables = np.zeros((3, batch.num_rows, 1 << len(FILTERS)), np.int64)
            for row, counts in enumerate(batch.column("counts").to_pylist()):
                for entry in counts:
                    tables[:, row, entry["fails"]] = entry["docs"], entry["good"], entry["toxic"]
            tables = tables.reshape(3, batch.num_rows, *[2] * len(FILTERS)).transpose(0, 1, *range(len(FILTERS) + 1, 1, -1))
            figures = audit_orders(*tables)
            steps = len(names) * len(FILTERS)
            yield pa.RecordBatch.from_pydict(
                {
                    "part": batch.column("part").take(pa.array(np.arange(batch.num_rows).repeat(steps))),
                    "filter_order": pa.array(np.tile(np.repeat(names, len(FILTERS)), batch.num_rows)),
                    "step": pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), batch.num_rows * len(names))),
                    **{name: pa.array(values.reshape(-1)) for name, values in figures.items()},
                }
            )

    return parts.mapInArrow(run, RESULT)
