"""Near duplicates by bottom-k sketches of word shingles.

One hash function orders all shingles, and a document's sketch is its k
lowest values.  Inverted lists of the retained values bring documents
together, the sketch of a pair's union estimates how similar it is, and the
full shingle sets decide.

Passages and families of copies that many documents share would make some
lists very long.  Two similar documents share many retained values, so it is
enough to list each document under its rarest ones.  A list that is still
long belongs to a large family; its members are first compared with the member
most like all others and with one that differs from list to list, which joins
most of them.  Those that are still apart are then compared with the whole
family, block by block, so no link is lost.  Pairs that the links found so far
have already joined are not checked again.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import ASCII_LOWER, stored, text_bytes

SHINGLE = 5
SIMILARITY = 0.8
SKETCH = 48
# Retained values that two documents of similarity 0.8 share at least, but for
# one pair in ten million.
SHARED = 22
# Lists up to this length are compared all with all at once.
SHORT_LIST = 16
# Shingles in a block of a large family, about; a document counts as DOC_SHINGLES more.
BLOCK_SHINGLES = 1 << 18
DOC_SHINGLES = 128
# Shingles that two blocks are compared on at a time.
COLUMNS = 2048
# An estimate may fall short of the true similarity by this many standard errors.
ERRORS = 4.5


def shingles(text: bytes, size: int) -> np.ndarray:
    """The text's set of shingles as sorted 64-bit hashes; one for a text of fewer words."""
    words = text.translate(ASCII_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(1, len(words) - size + 1)
    found = np.full(count, min(size, len(words)), np.uint64)
    for i in range(min(size, len(words))):
        found = (found ^ codes[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(32)
    return np.unique(found * np.uint64(0xD6E8FEB86659FD93))


def sketches(docs: DataFrame, size: int = SHINGLE, length: int = SKETCH) -> DataFrame:
    """Per document: doc_id, n_shingles, content (digest of the whole set; null if empty) and sketch."""

    def run(batches):
        for batch in batches:
            sets = [shingles(text, size) for text in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(map(len, sets), pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([s[:length].view(np.int64) for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "content", "sketch"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, content binary, sketch array<bigint>"
    )


def _listed(classes: DataFrame, similarity: float) -> DataFrame:
    """Each document under its rarest retained values that others share: doc, value, common.

    ``common`` says how usual the document's values are in all; it is highest
    for the document at the centre of a family.
    """
    values = classes.select("doc", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("docs")).filter("docs > 1")
    per_doc = values.join(shared, "value").groupBy("doc").agg(
        F.first("kept").alias("kept"), F.array_sort(F.collect_list(F.struct("docs", "value"))).alias("values")
    )
    # A short text's sketch is its whole set, so the bound is exact there.
    overlap = F.when(F.col("kept") <= int(SKETCH * similarity), F.ceil(F.col("kept") * similarity)).otherwise(SHARED)
    alone = F.col("kept") - F.size("values")
    wanted = F.greatest(F.lit(0), F.col("kept") - overlap + 1 - alone).cast("int")
    common = F.aggregate("values", F.lit(0).cast("bigint"), lambda total, value: total + value["docs"])
    return per_doc.select("doc", common.alias("common"), F.explode(F.slice("values", F.lit(1), wanted)).alias("v")).select(
        "doc", "common", F.col("v.value").alias("value")
    )


def _candidates(listed: DataFrame) -> DataFrame:
    """Different pairs (a < b) that the lists bring together."""
    lists = listed.groupBy("value").agg(
        F.count("*").alias("members"),
        F.max(F.struct("common", (-F.col("doc")).alias("doc"))).alias("centre"),
        F.min(F.struct(F.xxhash64("value", "doc").alias("draw"), F.col("doc"))).alias("other"),
    ).filter("members > 1")
    members = listed.join(lists, "value")
    short = (
        members.filter(F.col("members") <= SHORT_LIST)
        .groupBy("value")
        .agg(F.array_sort(F.collect_list("doc")).alias("docs"))
        .select("docs", F.posexplode("docs").alias("at", "a"))
        .select("a", F.explode(F.slice("docs", F.col("at") + 2, F.lit(SHORT_LIST))).alias("b"))
    )
    long = members.filter(F.col("members") > SHORT_LIST).select(
        "doc", F.explode(F.array(-F.col("centre.doc"), F.col("other.doc"))).alias("with")
    )
    long = long.select(F.least("doc", "with").alias("a"), F.greatest("doc", "with").alias("b")).filter("a < b")
    return short.unionByName(long).distinct()


def _estimate(a: Column, b: Column) -> Column:
    """Similarity by the sketch of the union: the share of its values that both have."""
    whole = (F.size(a) < SKETCH) & (F.size(b) < SKETCH)
    union = F.array_sort(F.array_union(a, b))
    union = F.when(whole, union).otherwise(F.slice(union, 1, SKETCH))
    return F.size(F.array_intersect(F.array_intersect(a, b), union)) / F.size(union)


def _verified(pairs: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    def run(batches):
        percent = round(similarity * 100)
        for batch in batches:
            keep, last, first = [], None, np.zeros(0, np.uint64)
            for a, b in zip(text_bytes(batch.column("text_a")), text_bytes(batch.column("text_b"))):
                if a != last:
                    last, first = a, shingles(a, size)
                second = shingles(b, size)
                both = len(np.intersect1d(first, second, assume_unique=True))
                keep.append(100 * both >= percent * (len(first) + len(second) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    a = texts.select(F.col("doc").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("doc").alias("b"), F.col("text").alias("text_b"))
    return pairs.select("a", "b").join(a, "a").join(b, "b").mapInArrow(run, "a bigint, b bigint")


def connected(links: DataFrame) -> DataFrame:
    """Connected components of the links (a, b): id and component, the smallest id reachable.

    In each round every id takes the smallest label among its neighbours, and
    then that label's own label, so distances halve.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    labels = stored(both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("id"), F.least("a", "low").alias("component")))
    while True:
        near = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("low"))
        step = labels.join(near, F.col("id") == F.col("a")).select("id", "component", F.least("component", "low").alias("new"))
        jump = step.select(F.col("id").alias("at"), F.col("new").alias("further"))
        step = stored(
            step.join(jump, F.col("new") == F.col("at")).select("id", F.col("further").alias("new"), (F.col("component") != F.col("further")).alias("moved"))
        )
        labels = step.select("id", F.col("new").alias("component"))
        if step.filter("moved").isEmpty():
            return labels


def _families(listed: DataFrame) -> DataFrame:
    """Documents that long lists bring together, directly or through others: doc and family."""
    lists = listed.groupBy("value").agg(F.count("*").alias("members"), F.min("doc").alias("a")).filter(F.col("members") > SHORT_LIST)
    together = connected(listed.join(lists, "value").select("a", F.col("doc").alias("b")).distinct())
    return together.select(F.col("id").alias("doc"), F.col("component").alias("family"))


def common_shingles(first: list[np.ndarray], second: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``first`` shares with each one of ``second``."""
    sides = [(np.concatenate(sets), np.repeat(np.arange(len(sets)), list(map(len, sets))), len(sets)) for sets in (first, second)]
    shared = np.intersect1d(sides[0][0], sides[1][0])
    found = np.zeros((len(first), len(second)), np.float32)
    for start in range(0, len(shared), COLUMNS):
        part, has = shared[start : start + COLUMNS], []
        for values, owners, count in sides:
            at = np.minimum(np.searchsorted(part, values), len(part) - 1)
            known = part[at] == values
            has.append(np.zeros((count, len(part)), np.float32))
            has[-1][owners[known], at[known]] = 1
        found += has[0] @ has[1].T
    return found.astype(np.int64)


def _links_within(families: DataFrame, labels: DataFrame, classes: DataFrame, docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """Links (a, b) between members of one family that ``labels`` leave apart.

    Of two such members at least one is outside the family's largest group, so
    these are compared with all members.  Both sides are cut into blocks of
    documents of about the same size; one link per document and group is
    returned.
    """
    members = families.join(labels, F.col("doc") == F.col("id"), "left").select("doc", "family", F.coalesce("component", "doc").alias("label"))
    groups = members.groupBy("family", "label").agg(F.count("*").alias("docs"))
    largest = groups.groupBy("family").agg(F.max_by("label", F.struct("docs", "label")).alias("largest"), F.count("*").alias("groups"))
    # Sizes of similar documents are at most one step apart.
    step = F.floor(F.log(F.col("n")) / (0.001 - math.log(similarity))).alias("step")
    members = stored(
        members.join(largest.filter("groups > 1"), "family").join(classes.select("doc", "n"), "doc")
        .select("doc", "family", "label", (F.col("label") != F.col("largest")).alias("outside"), "n", step)
    )
    blocks = members.groupBy("family", "step").agg(F.ceil(F.sum(F.col("n") + DOC_SHINGLES) / BLOCK_SHINGLES).alias("blocks"))
    block = F.struct("step", F.pmod(F.xxhash64("doc"), F.col("blocks")).alias("nth")).alias("block")
    members = members.join(blocks, ["family", "step"]).select("doc", "family", "label", "outside", block)
    used = stored(members.groupBy("family", "block").agg(F.max("outside").alias("outside")))
    tasks = used.filter("outside").select("family", F.col("block").alias("first")).join(
        used.select("family", F.col("block").alias("second")), "family"
    ).filter(F.abs(F.col("first.step") - F.col("second.step")) <= 1)

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc"), "text").join(members, "doc")
    sides = [
        texts.filter(chosen).withColumnRenamed("block", side).join(tasks, ["family", side])
        .select("family", "first", "second", F.lit(side == "first").alias("is_first"), "doc", "label", "text")
        for side, chosen in (("first", F.col("outside")), ("second", F.lit(True)))
    ]

    def compare(table):
        percent = round(similarity * 100)
        sides = [table.filter(pc.equal(table["is_first"], side)) for side in (True, False)]
        sets = [[shingles(text, size) for text in text_bytes(side["text"])] for side in sides]
        docs, labels = ([side[name].to_numpy() for side in sides] for name in ("doc", "label"))
        both = common_shingles(*sets)
        sizes = [np.array(list(map(len, side))) for side in sets]
        similar = 100 * both >= percent * (sizes[0][:, None] + sizes[1] - both)
        a, b = np.nonzero(similar & (labels[0][:, None] != labels[1]))
        one = np.unique(np.stack((a, labels[1][b])), axis=1, return_index=True)[1]
        return pa.table({"a": docs[0][a[one]], "b": docs[1][b[one]]})

    return sides[0].unionByName(sides[1]).groupBy("family", "first", "second").applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, size: int = SHINGLE, similarity: float = SIMILARITY) -> DataFrame:
    """Group documents that are linked by similar texts.

    Two documents are linked when the Jaccard similarity of their sets of
    ``size``-word shingles is at least ``similarity``; case of A-Z and white
    space don't count.  A text of fewer words is one shingle; null and empty
    texts have none and are linked with nothing.

    Returns one row per input row: doc_id (bigint), n_shingles, component_id
    (smallest id that links lead to, its own included) and kept (whether that
    is the row's own).  Rows without an id have no component unless their text
    has a twin with one.
    """
    rows = stored(sketches(docs, size))
    # Documents with the same set are one class, named by the smallest id.
    classes = stored(
        rows.filter(F.col("content").isNotNull()).groupBy("content")
        .agg(F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"))
        .filter(F.col("doc").isNotNull())
    )
    side = {s: classes.select(F.col("doc").alias(s), F.col("n").alias(f"n_{s}"), F.col("sketch").alias(f"sketch_{s}")) for s in "ab"}
    estimate = _estimate(F.col("sketch_a"), F.col("sketch_b"))
    floor = similarity - ERRORS * math.sqrt(similarity * (1 - similarity) / SKETCH)
    listed = stored(_listed(classes, similarity))
    pairs = stored(
        _candidates(listed).join(side["a"], "a").join(side["b"], "b")
        .filter(F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * (similarity - 1e-9))
        .select("a", "b", estimate.alias("estimate"))
        .filter(F.col("estimate") >= floor)
    )
    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = stored(docs.select(F.col("doc_id").cast("bigint"), "text").join(involved, "doc_id", "left_semi").withColumnRenamed("doc_id", "doc"))

    # First every document with its most similar partner, then what may still join groups.
    best = pairs.groupBy("b").agg(F.max(F.struct("estimate", (-F.col("a")).alias("a"))).alias("best"))
    links = stored(_verified(best.select((-F.col("best.a")).alias("a"), "b"), texts, size, similarity))
    labels = connected(links)
    label = {s: labels.select(F.col("id").alias(s), F.col("component").alias(f"label_{s}")) for s in "ab"}
    apart = pairs.join(label["a"], "a", "left").join(label["b"], "b", "left").filter(
        F.coalesce("label_a", "a") != F.coalesce("label_b", "b")
    )
    links = stored(links.unionByName(_verified(apart, texts, size, similarity)))
    labels = connected(links)
    further = stored(_links_within(_families(listed), labels, classes, docs, size, similarity))
    if not further.isEmpty():
        labels = connected(links.unionByName(further))

    groups = classes.join(labels, F.col("doc") == F.col("id"), "left").select("content", F.coalesce("component", "doc").alias("group"))
    component = F.coalesce("group", "doc_id")
    return rows.drop("sketch").join(groups, "content", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept")
    )
