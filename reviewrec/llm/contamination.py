"""Benchmark decontamination with suffix arrays over the training texts.

The documents of a task form a shard, and the shard's suffixes are sorted.
Every suffix of every benchmark item is then looked up by binary search,
which gives its longest verbatim match and all places where its first words
stand.  Words that no benchmark item holds can't be part of a match, so they
only separate the stretches that are sorted.

Benchmark items are handed to the tasks in blocks of bounded size; each block
is searched for in all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import WORDS_ONLY, text_bytes

WINDOW = 10
# Text of benchmark items that one pass hands to every task.
BLOCK_BYTES = 16_000_000
# Words of documents that are sorted together.
SHARD_WORDS = 2_000_000


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORDS_ONLY).split()


def suffix_array(codes: np.ndarray, longest: int) -> np.ndarray:
    """Starts of the suffixes of ``codes`` in the order of their first ``longest`` items.

    Ranks by the first k items give ranks by the first 2k items, until k
    reaches ``longest``.
    """
    rank, k = codes.astype(np.int64), 1
    while True:
        order = np.argsort(rank, kind="stable")
        if k >= longest or not len(codes):
            return order
        ordered = rank[order]
        rank[order] = np.cumsum(np.concatenate(([0], ordered[1:] != ordered[:-1])))
        following = np.zeros_like(rank)
        following[:-k] = rank[k:] + 1 if k < len(rank) else 0
        rank = rank * (len(rank) + 1) + following
        k *= 2


class BenchmarkBlock:
    """The windows and suffixes of some benchmark items, ready for look-up."""

    def __init__(self, items: list[tuple[int | None, str | None]], window: int):
        texts = [words_of((text or "").encode()) for _, text in items]
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for words in texts for w in words}), 1)}
        sizes = np.array([len(words) for words in texts], np.int64)
        self.codes = np.array([self.vocabulary[w] for words in texts for w in words], np.int32)
        self.items = [item for item, _ in items]
        # A window starts at every word that has enough words of its item after it.
        self.starts = _ranges(np.cumsum(sizes) - sizes, np.where(sizes > 0, np.maximum(sizes - window, 0) + 1, 0))
        self.owners = np.searchsorted(np.cumsum(sizes), self.starts, side="right")
        self.sizes = np.cumsum(sizes)[self.owners] - self.starts
        self.lengths = np.minimum(window, sizes[self.owners])
        self.longest = int(sizes.max(initial=0))
        self.shortest = int(self.lengths.min(initial=window))

    def search(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look every suffix up in ``codes``.

        Returns the sorted suffix starts, and for each benchmark suffix the
        part of them that begins with its window.
        """
        array = suffix_array(codes, self.longest)
        count = len(self.starts)
        low, high = np.zeros(count, np.int64), np.full(count, len(array), np.int64)
        first, last = low.copy(), low.copy()
        padded = np.concatenate((codes, np.zeros(self.longest + 1, codes.dtype)))
        active = np.arange(count)
        for depth in range(int(self.lengths.max(initial=0))):
            active = active[self.lengths[active] > depth]
            if not len(active):
                break
            wanted = self.codes[self.starts[active] + depth]
            following = padded[depth:]
            low[active], high[active] = (
                _bisect(array, following, wanted + right, low[active], high[active]) for right in (0, 1)
            )
            active = active[high[active] > low[active]]
            whole = active[self.lengths[active] == depth + 1]
            first[whole], last[whole] = low[whole], high[whole]
        return array, first, last

    def match_lengths(self, codes: np.ndarray, places: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How many words each suffix in ``rows`` shares with ``codes`` from the given place on, its window at least.

        The words of each text must be followed by a 0 in ``codes``.
        """
        lengths, active = self.lengths[rows], np.arange(len(rows))
        while len(active):
            active = active[lengths[active] < self.sizes[rows[active]]]
            ahead = lengths[active]
            active = active[codes[places[active] + ahead] == self.codes[self.starts[rows[active]] + ahead]]
            lengths[active] += 1
        return lengths


def _bisect(array, following, wanted, low, high):
    """For each query, the first suffix in low..high whose next word isn't below ``wanted``."""
    low, high = low.copy(), high.copy()
    while True:
        open_ = low < high
        if not open_.any():
            return low
        middle = (low + high) // 2
        below = open_ & (following[array[np.minimum(middle, len(array) - 1)]] < wanted)
        low = np.where(below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)


def _search_shard(texts: list[list[bytes]], block: BenchmarkBlock):
    """Per document: hit spans as (start, end) word pairs, item ids, and the longest match."""
    sizes = np.array([len(words) for words in texts], np.int64)
    ends = np.cumsum(sizes + 1)
    codes = np.zeros(int(ends[-1]) if len(ends) else 0, np.int32)
    get = block.vocabulary.get
    for words, end in zip(texts, ends):
        codes[end - 1 - len(words) : end - 1] = [get(word, 0) for word in words]

    # Only stretches of benchmark words that can hold a window are sorted.
    edges = np.flatnonzero(np.diff(np.concatenate(([0], codes != 0, [0]))))
    starts, stops = edges[::2], edges[1::2]
    long_enough = stops - starts >= block.shortest
    starts, stops = starts[long_enough], stops[long_enough]
    places = _ranges(starts, stops - starts + 1)
    places = places[places < len(codes)]
    array, first, last = block.search(codes[places])

    found = np.flatnonzero(last > first)
    rows = np.repeat(found, (last - first)[found])
    hits = places[array[_ranges(first[found], (last - first)[found])]]
    docs = np.searchsorted(ends, hits, side="right")
    begin = hits - (ends - sizes - 1)[docs]

    spans: list[list[list[int]]] = [[] for _ in texts]
    items: list[set] = [set() for _ in texts]
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, docs, block.match_lengths(codes, hits, rows))
    for i in np.lexsort((begin, docs)):
        doc, start, end = docs[i], int(begin[i]), int(begin[i] + block.lengths[rows[i]])
        if spans[doc] and start <= spans[doc][-1][1]:
            spans[doc][-1][1] = max(end, spans[doc][-1][1])
        else:
            spans[doc].append([start, end])
    for doc, owner in set(zip(docs.tolist(), block.owners[rows].tolist())):
        items[doc].add(block.items[owner])
    return spans, items, longest


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All integers of the ranges start..start+size, one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def _blocks(benchmark: DataFrame, window: int) -> Iterator[BenchmarkBlock]:
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"] or "")
        if size >= BLOCK_BYTES:
            yield BenchmarkBlock(block, window)
            block, size = [], 0
    yield BenchmarkBlock(block, window)


def _shards(batches: Iterator[pa.RecordBatch]):
    """Groups of whole rows with about SHARD_WORDS words: the rows and their texts' words."""
    for batch in batches:
        texts, start, size = [], 0, 0
        for i, text in enumerate(text_bytes(batch.column("text"))):
            texts.append(words_of(text))
            size += len(texts[-1])
            if size >= SHARD_WORDS:
                yield batch.slice(start, i + 1 - start), texts
                texts, start, size = [], i + 1, 0
        if texts:
            yield batch.slice(start), texts


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where benchmark items stand word for word in the documents.

    A match is ``window`` words of an item in a row, or the whole item if it
    is shorter; case of A-Z and punctuation don't count.  Returns one row per
    document: doc_id, n_words, spans (array of start and end word, not
    overlapping), items (ids of the items found, as text, sorted) and
    longest_match in words.  Null texts and items have no words and match
    nothing.  Rows that repeat a doc_id give one row, with the matches of all.
    """

    def search(block):
        def run(batches):
            for rows, texts in _shards(batches):
                spans, items, longest = _search_shard(texts, block.value)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.array([len(words) for words in texts], pa.int64()),
                        pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                        pa.array([[str(x) for x in ids if x is not None] for ids in items], pa.list_(pa.string())),
                        pa.array(longest, pa.int64()),
                    ],
                    ["doc_id", "n_words", "spans", "items", "longest_match"],
                )

        return run

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words bigint, spans array<array<bigint>>, items array<string>, longest_match bigint"
    found = None
    for block in _blocks(benchmark, window):
        shared = docs.sparkSession.sparkContext.broadcast(block)
        part = docs.select("doc_id", "text").mapInArrow(search(shared), schema)
        found = part if found is None else found.unionByName(part)
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.max("longest_match").alias("longest_match"),
    )


def words_hit(spans):
    """Number of different words that the spans cover."""
    ordered = F.array_sort(spans)
    start = F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).cast("bigint").alias("end"))

    def add(state, span):
        new = F.greatest(F.lit(0), span[1] - F.greatest(state["end"], span[0]))
        return F.struct((state["words"] + new).alias("words"), F.greatest(state["end"], span[1]).alias("end"))

    return F.aggregate(ordered, start, add, lambda state: state["words"])


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark match."""

    def clean(block):
        def run(batches):
            for rows, texts in _shards(batches):
                spans, _, _ = _search_shard(texts, block.value)
                yield rows.filter(pa.array([not found for found in spans], pa.bool_()))

        return run

    for block in _blocks(benchmark, window):
        docs = docs.mapInArrow(clean(docs.sparkSession.sparkContext.broadcast(block)), docs.schema)
    return docs
