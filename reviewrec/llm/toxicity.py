"""Toxicity by a support vector machine on a subsequence string kernel.

The kernel of two words grows with the subsequences of letters that they
share and shrinks with the gaps in them, so an insult stays close to itself
when characters are inserted or left out.  A word is described by its kernel
with some landmark words (Nyström's approximation of the full kernel), a
linear machine is trained on labelled sentences, and a document is as toxic as
its most toxic word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import ASCII_LOWER, stored, text_bytes

# Labelled documents of each class that the model is fitted on, about.
SAMPLE_DOCS = 3_000
# Landmarks at most, far above the insults that a corpus holds.
LANDMARKS = 500
# Weight of toxic documents in training; clean ones are far more common.
TOXIC_SHARE = 0.3
# Sentences that must hold a word before it can be a landmark.
SUPPORT = 4
# How clearly a landmark must set toxic sentences apart: six of them and no clean one are the least,
# and a tenth of what the clearest one reaches; among very many words some always stand out by chance.
CONTRAST = 4.0
CONTRAST_SHARE = 0.1
# Fewest bytes of a landmark.
STEM = 4
SUBSEQUENCE = 3
GAP = 0.8
# Landmarks have at most half as many letters; longer words are near none.
WIDTH = 32
# Share of a landmark's letters that a word needs before the kernel is computed.
OVERLAP = 0.8
# Words that are compared together.
GROUP = 20_000
MAX_WORDS = 500_000

# White space and the usual punctuation around words; what stands inside a
# word, such as the dots of a disguised insult, stays.
EDGES = b".,;:!?\"'()[]{}<>"


def _matrix(words: list[bytes]) -> np.ndarray:
    """Words as rows of bytes, padded with zeros."""
    return np.array(words, f"S{WIDTH}").view(np.uint8).reshape(len(words), WIDTH)


def _letters(matrix: np.ndarray) -> np.ndarray:
    """The set of characters in each word, as a bit mask of 64 classes."""
    bits = np.where(matrix > 0, np.uint64(1) << (matrix & 63).astype(np.uint64), np.uint64(0))
    return np.bitwise_or.reduce(bits, axis=1)


def subsequence_kernel(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Weight of the common subsequences of SUBSEQUENCE letters of words and others, row by row.

    Both hold one word per row, zeros where it has ended; ``others`` may be a
    single row.  A subsequence counts GAP to the power of the stretch it takes
    in both words.
    """
    width = others.shape[1]
    apart = np.arange(width)[None, :] - np.arange(width)[:, None]
    decay = np.where(apart >= 0, GAP ** np.maximum(apart, 0.0), 0).astype(np.float32)
    # begun[s][:, j]: subsequences of s letters begun in the letters of the
    # word so far and the first j of the other, with the stretch since then.
    begun = np.zeros((SUBSEQUENCE, len(words), width + 1), np.float32)
    begun[0] = 1
    total = np.zeros(len(words))
    for letter in words.T:
        equal = np.float32(GAP**2) * ((letter[:, None] == others) & (letter[:, None] > 0))
        total += (equal * begun[-1][:, :-1]).sum(1)
        for size in range(SUBSEQUENCE - 1, 0, -1):
            begun[size][:, 1:] = np.float32(GAP) * begun[size][:, 1:] + (equal * begun[size - 1][:, :-1]) @ decay
    return total


@dataclass
class ToxicityModel:
    """Landmark words, the map from their kernels to features, and the trained weights."""

    landmarks: list[bytes]
    to_features: np.ndarray
    weights: np.ndarray
    bias: float

    @staticmethod
    def with_landmarks(landmarks: list[bytes]) -> ToxicityModel:
        model = ToxicityModel(landmarks, np.eye(len(landmarks)), np.zeros(len(landmarks)), -1.0)
        if landmarks:
            values, vectors = np.linalg.eigh(model.kernels(landmarks))
            model.to_features = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
        return model

    def kernels(self, words: list[bytes]) -> np.ndarray:
        """Normalised kernel of each word with each landmark.

        It is 1 where the word begins with the landmark, and 0 where too few
        letters are shared or the word is otherwise twice as long.
        """
        found = np.zeros((len(words), len(self.landmarks)))
        for start in range(0, len(words), GROUP):
            matrix = _matrix(words[start : start + GROUP])
            letters, sizes = _letters(matrix), np.count_nonzero(matrix, axis=1)
            for i, landmark in enumerate(self.landmarks):
                mark = _matrix([landmark])[:, : len(landmark)]
                shared = np.bitwise_count(letters & _letters(mark))
                near = np.flatnonzero(
                    (shared >= OVERLAP * int(_letters(mark)[0]).bit_count()) & (sizes < 2 * mark.size) & (sizes >= SUBSEQUENCE)
                )
                if len(near):
                    close = matrix[near, : 2 * mark.size]
                    own = subsequence_kernel(close, close) * subsequence_kernel(mark, mark)
                    found[start + near, i] = subsequence_kernel(close, mark) / np.sqrt(own)
                # Landmarks are often stems: a word that begins with one counts as equal to it.
                found[start + np.flatnonzero((matrix[:, : mark.size] == mark).all(1)), i] = 1
        return found

    def decide(self, kernels: np.ndarray) -> np.ndarray:
        return kernels @ self.to_features @ self.weights + self.bias

    def train(self, kernels: np.ndarray, toxic: np.ndarray, rounds: int = 5_000, penalty: float = 1e-3) -> None:
        """Fit the weights by gradient descent on the squared hinge loss."""
        if not len(kernels) or toxic.all() or not toxic.any():
            return
        features, sign = kernels @ self.to_features, np.where(toxic, 1.0, -1.0)
        share = np.where(toxic, TOXIC_SHARE / toxic.sum(), (1 - TOXIC_SHARE) / (~toxic).sum())
        step = 0.5 / (1 + (features**2).sum(1).max())
        for _ in range(rounds):
            miss = np.maximum(0, 1 - sign * (features @ self.weights + self.bias)) * sign * share
            self.weights += step * (2 * features.T @ miss - penalty * self.weights)
            self.bias += step * 2 * miss.sum()


def split_words(text: bytes) -> list[bytes]:
    return text.translate(ASCII_LOWER).split()


def _sentences(docs: DataFrame, labels: DataFrame, sample_docs: int) -> DataFrame:
    """Sentences of a bounded sample of labelled documents: doc (a hash of the whole text), toxic, sentence.

    The sample is drawn from the labels, so only its documents are looked up.
    """
    marks = labels.filter("doc_id is not null and toxic is not null").select("doc_id", (F.col("toxic") == 1).alias("toxic")).distinct()
    sizes = {row["toxic"]: row["n"] for row in marks.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = F.when(F.col("toxic"), sample_docs / max(sizes.get(True, 0), 1)).otherwise(sample_docs / max(sizes.get(False, 0), 1))
    chosen = marks.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    sentence = F.explode(F.split("text", r"[.!?]\s+|\n+")).alias("sentence")
    found = docs.select("doc_id", "text").filter(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
    return stored(found.select(F.xxhash64("text").alias("doc"), "toxic", sentence).filter("sentence != ''"))


def _landmarks(sentences: DataFrame, count: int) -> list[bytes]:
    """The words, or beginnings of words, that clearly set toxic sentences apart.

    A word counts once for each different pair of words around it, so that
    many copies of one text don't make its words look telling.
    """

    def words(batches):
        for batch in batches:
            rows = []
            for toxic, text in zip(batch.column("toxic").to_pylist(), text_bytes(batch.column("sentence"))):
                found = [word.strip(EDGES) for word in split_words(text)]
                rows += [(toxic, word, before + b" " + after) for before, word, after in zip([b"", *found], found, [*found[1:], b""])]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.bool_(), pa.binary(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["toxic", "word", "around"])

    counts = (
        sentences.mapInArrow(words, "toxic boolean, word binary, around binary")
        .filter(F.octet_length("word") >= STEM)
        .distinct()
        .groupBy("word")
        .agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"))
    )
    ends = F.explode(F.sequence(F.lit(STEM), F.least(F.octet_length("word"), F.lit(WIDTH // 2)))).alias("end")
    stems = (
        counts.select("*", ends)
        .groupBy(F.substring("word", F.lit(1), F.col("end")).alias("stem"))
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(F.col("toxic") >= SUPPORT)
    )
    apart = F.log((F.col("toxic") + 0.1) / (F.col("clean") + 1)) * F.sqrt("toxic")
    stems = stems.withColumn("apart", apart).filter(F.col("apart") >= CONTRAST)
    best = stems.orderBy(F.desc("apart"), F.octet_length("stem").desc(), "stem").limit(count * WIDTH).collect()
    best = [row for row in best if row["apart"] >= CONTRAST_SHARE * best[0]["apart"]]
    chosen: list[bytes] = []
    for stem in (bytes(row["stem"]) for row in best):
        if not any(stem.startswith(other) or other.startswith(stem) for other in chosen):
            chosen.append(stem)
    return chosen[:count]


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS, landmarks: int = LANDMARKS) -> ToxicityModel:
    """Fit on the documents (doc_id, text) that ``labels`` (doc_id, toxic: 0 or 1) marks.

    About ``sample_docs`` documents of each class are used; rows with a null
    are left out.  A document's label says little about most of its sentences,
    so the machine is trained on the one that comes nearest to a landmark.
    """
    sentences = _sentences(docs, labels, sample_docs)
    model = ToxicityModel.with_landmarks(_landmarks(sentences, landmarks))
    if not model.landmarks:
        return model
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def nearest(batches):
        nothing = [0.0] * len(shared.value.landmarks)
        known = WordScores(lambda words: [tuple(row.tolist()) if row.any() else None for row in shared.value.kernels(words)])
        for batch in batches:
            texts = [split_words(text) for text in text_bytes(batch.column("sentence"))]
            known.of([word for words in texts for word in words])
            kernels = [max(known.of(words), key=max, default=nothing) for words in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("toxic"), pa.array(kernels, pa.list_(pa.float64()))], ["doc", "toxic", "kernels"]
            )

    rows = (
        sentences.mapInArrow(nearest, "doc bigint, toxic boolean, kernels array<double>")
        .groupBy("doc", "toxic")
        .agg(F.max(F.struct(F.array_max("kernels"), "kernels")).alias("nearest"))
        .orderBy("doc", "toxic")
        .select("toxic", "nearest.kernels")
        .collect()
    )
    model.train(np.array([row["kernels"] for row in rows]), np.array([row["toxic"] for row in rows]))
    return model


class WordScores:
    """Values of words, each worked out once; words whose value is None are passed over."""

    def __init__(self, score):
        self.score = score
        self.known: dict[bytes, object] = {}

    def of(self, words: list[bytes]) -> list:
        new = list(set(words).difference(self.known))
        if new:
            if len(self.known) > MAX_WORDS:
                self.known = {}
                new = list(set(words))
            for start in range(0, len(new), GROUP):
                group = new[start : start + GROUP]
                self.known.update(zip(group, self.score([word.strip(EDGES)[:WIDTH] for word in group])))
        return [value for value in map(self.known.__getitem__, words) if value is not None]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every document: doc_id and score, from 0 to 1, higher for likelier toxic.

    A document without any word near a landmark, an empty or a null text gets
    the model's lowest common score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        model = shared.value
        known = WordScores(lambda words: [None if value == model.bias else value for value in model.decide(model.kernels(words)).tolist()])
        for batch in batches:
            found = []
            for start in range(0, batch.num_rows, 500):
                texts = [split_words(text) for text in text_bytes(batch.column("text").slice(start, 500))]
                known.of([word for words in texts for word in words])
                found += [max(known.of(words), default=model.bias) for words in texts]
            scores = 1 / (1 + np.exp(-4 * np.clip(np.array(found, float), -20, 20)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
