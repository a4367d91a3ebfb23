"""Language identification with bit-sliced Bloom filters of letter n-grams.

Each language has a Bloom filter of the n-grams that are usual in it.  The
filters are stored side by side: a slot of the table is a bit mask with one
bit per language, so looking an n-gram up once gives all languages that have
it.  A text's n-grams are counted per language, and what its filter would
have answered by chance is taken off; the language with the most wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

UNKNOWN = "und"
LENGTH = 4
# Documents per language that the filters are fitted on, about.
SAMPLE_DOCS = 2_000
# An n-gram is usual in a language if it makes up at least this share of all.
USUAL = 2e-5
SLOTS_PER_GRAM = 16
# Characters of a text that are looked at together.
CHUNK = 1 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xC2B2AE3D27D4EB4F)
_LETTERS = np.zeros(0x110000, bool)


def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    if not _LETTERS[65]:
        _LETTERS[:] = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _LETTERS


def ngrams(text: str):
    """Hashes of the text's n-grams, a chunk at a time; anything but letters counts as a space.

    An n-gram has a letter in second place, so that it covers a word's start
    or inside but never a gap alone.
    """
    for start in range(0, len(text), CHUNK):
        part = " " + text[start : start + CHUNK].lower() + " " * (LENGTH - 1)
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4")
        letter = _letters()[codes]
        codes = np.where(letter, codes, np.uint32(32)).astype(np.uint64)
        grams = codes[: 1 - LENGTH]
        for i in range(1, LENGTH):
            grams = grams * _MIX + codes[i : len(codes) - LENGTH + 1 + i]
        yield grams[letter[1 : len(letter) - LENGTH + 2]] * _MIX2


@dataclass
class LanguageFilters:
    """Languages (most frequent first), the table of bit masks, and each filter's rate of chance answers."""

    languages: list[str]
    table: np.ndarray
    chance: np.ndarray

    @staticmethod
    def build(grams: dict[str, np.ndarray]) -> LanguageFilters:
        languages = list(grams)
        most = max(map(len, grams.values()), default=0)
        bits = max(10, (SLOTS_PER_GRAM * most).bit_length())
        table = np.zeros((1 << bits, max(1, -(-len(languages) // 64))), np.uint64)
        for i, found in enumerate(grams.values()):
            for slots in LanguageFilters._slots(found, bits):
                table[slots, i // 64] |= np.uint64(1 << i % 64)
        filled = np.array([(table[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean() for i in range(len(languages))])
        return LanguageFilters(languages, table, filled**2)

    @staticmethod
    def _slots(grams: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        shift = np.uint64(64 - bits)
        return grams >> shift, (grams ^ grams >> np.uint64(29)) * _MIX >> shift

    def predict(self, text: str | None) -> tuple[str, float]:
        """The text's language and the share of its n-grams that are usual in it."""
        total, hits = 0, np.zeros(len(self.languages))
        bits = len(self.table).bit_length() - 1
        for grams in ngrams(text or ""):
            first, second = self._slots(grams, bits)
            masks = self.table[first] & self.table[second]
            total += len(grams)
            hits += [np.count_nonzero(masks[:, i // 64] & np.uint64(1 << i % 64)) for i in range(len(hits))]
        if not total or not self.languages:
            return UNKNOWN, 0.0
        shares = (hits / total - self.chance) / (1 - self.chance)
        best = int(np.argmax(shares))
        return self.languages[best], float(np.clip(shares[best], 0, 1))


def fit_languages(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageFilters:
    """Fit filters on documents with ``text`` and a non-null ``lang``.

    About ``sample_docs`` documents of each language are used, chosen by a
    hash of their text.  Without labelled documents there are no languages,
    and every text is then of unknown language.
    """
    labelled = docs.select("lang", "text").filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {
        row["lang"]: row["docs"]
        for row in labelled.groupBy("lang").agg(F.count("*").alias("docs")).orderBy(F.desc("docs"), "lang").collect()
    }
    if not sizes:
        return LanguageFilters.build({})
    share = F.create_map(*(F.lit(x) for lang, docs in sizes.items() for x in (lang, sample_docs / docs)))[F.col("lang")]
    chosen = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)

    def count(batches):
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                for grams in ngrams(text):
                    found, n = np.unique(grams.view(np.int64), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(n)], ["lang", "gram", "n"])

    counts = stored(
        chosen.select("lang", "text").mapInArrow(count, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    # At most 1 / USUAL n-grams of a language can be usual.
    usual = counts.join(totals, "lang").filter(F.col("n") >= F.col("total") * USUAL)
    grams: dict[str, list[int]] = {lang: [] for lang in sizes}
    for row in usual.select("lang", "gram").collect():
        grams[row["lang"]].append(row["gram"])
    return LanguageFilters.build({lang: np.array(found, np.int64).view(np.uint64) for lang, found in grams.items()})


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict the language of every text.

    Returns one row per input row: doc_id, lang_pred (a fitted language, or
    ``und`` if the text is null or has no letter) and score, from 0 to 1.
    Between equal languages the one with more fitted documents wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(batches):
        for batch in batches:
            found = [shared.value.predict(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def keep_identified(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """The documents, with all their columns, whose text is in a known language."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array([shared.value.predict(t)[0] != UNKNOWN for t in batch.column("text").to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
