"""Licence statements in documents, found through their rarest words.

Every rule is a short text with a key phrase that must stand in it word for
word.  The words of all rules are weighted by how few documents hold them,
and each rule is indexed under the rarest word of its key phrase, with that
word's place in the rule.  Only documents that hold such a word are looked at
further: its place gives the place where the rule would begin, the key phrase
is verified there, and the rule's other words are looked up at their relative
positions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import lower_ascii

# Everything in ASCII but digits and letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Rule:
    """A label, the text that earns it, and the phrase within it that is mandatory."""

    label: str
    text: str
    phrase: str
    # Share of the text, by rarity of its words, that must stand in place.
    share: float = 0.6

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def phrase_start(self) -> int:
        n = len(self.phrase.split())
        return next(i for i in range(len(self.words)) if self.words[i : i + n] == self.phrase.split())


# Phrases that count wherever they stand.
PHRASES = (
    Rule("cc-by", "cc by", "cc by"),
    Rule("gpl", "general public license", "general public license"),
    Rule("reserved", "all rights reserved", "all rights reserved"),
)
# Usual wordings of particular licences.
STATEMENTS = (
    Rule("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    Rule("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Rule("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Rule("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Rule("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license"),
    Rule("mit", "released under the mit license", "mit license"),
    Rule("mpl-2.0", "subject to the terms of the mozilla public license", "mozilla public license"),
)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def word_rarity(docs: DataFrame, words: list[str]) -> dict[str, float]:
    """Inverse document frequency of the given words over all documents."""
    wanted = F.array(*map(F.lit, words))
    rows = docs.select(F.array_intersect(_words(F.col("text")), wanted).alias("held"))
    counts = rows.select(F.explode("held").alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()
    total = docs.count()
    held = {row["word"]: row["n"] for row in counts}
    return {word: math.log((total + 1) / (held.get(word, 0) + 0.5)) + 0.01 for word in words}


def licences(docs: DataFrame, phrases: tuple[Rule, ...] = PHRASES, statements: tuple[Rule, ...] = STATEMENTS) -> DataFrame:
    """Find licence phrases and statements in every document.

    Returns one row per input row: doc_id, n_words, n_base (places where a
    rule of ``phrases`` stands), first_word and last_word (where the first and
    the last of them start, counting words from 0; null without one),
    base_labels and labels (sorted, without repeats, joined by commas; labels
    also has the statements') and score, from 0 to 1: the weighted share of
    the best-matching rule that stands in place, 0 without any.  Null and
    empty texts have no words and no labels.
    """
    rules = [*phrases, *statements]
    rarity = word_rarity(docs, sorted({word for rule in rules for word in rule.words}))
    rarest = {rule: max(rule.phrase.split(), key=lambda word: (rarity[word], word)) for rule in rules}
    rare = F.array(*map(F.lit, sorted(set(rarest.values()))))

    words = F.col("words")
    places = F.filter(
        F.transform(words, lambda word, i: F.struct(word.alias("word"), i.alias("at"))),
        lambda place: F.array_contains(rare, place["word"]),
    )
    rows = docs.select("doc_id", _words(F.col("text")).alias("words")).select(
        "doc_id",
        "words",
        F.when(F.arrays_overlap(words, rare), places).otherwise(F.array().cast("array<struct<word:string,at:int>>")).alias("places"),
    )
    rows = rows.select("*", *(_starts(rule, rarest[rule]).alias(f"starts_{i}") for i, rule in enumerate(rules)))
    shares = [_share(rule, rarity, F.col(f"starts_{i}")) for i, rule in enumerate(rules)]
    rows = rows.select("*", *(share.alias(f"share_{i}") for i, share in enumerate(shares)))

    base = F.flatten(F.array(*(F.col(f"starts_{i}") for i in range(len(phrases)))))
    found = [F.when(F.col(f"share_{i}") >= rule.share, F.lit(rule.label)) for i, rule in enumerate(rules)]
    return rows.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(base).cast("bigint").alias("first_word"),
        F.array_max(base).cast("bigint").alias("last_word"),
        _joined(found[: len(phrases)]).alias("base_labels"),
        _joined(found).alias("labels"),
        F.greatest(*(F.col(f"share_{i}") for i in range(len(rules)))).alias("score"),
    )


def _joined(labels: list[Column]) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))), ",")


def _starts(rule: Rule, rarest: str) -> Column:
    """Where the rule's key phrase stands, from the places of its rarest word."""
    phrase = rule.phrase.split()
    candidates = F.transform(
        F.filter("places", lambda place: place["word"] == rarest), lambda place: place["at"] - phrase.index(rarest)
    )
    expected = F.array(*map(F.lit, phrase))
    return F.filter(
        candidates, lambda start: (start >= 0) & (F.slice("words", F.greatest(start, F.lit(0)) + 1, len(phrase)) == expected)
    )


def _share(rule: Rule, rarity: dict[str, float], starts: Column) -> Column:
    """The largest weighted share of the rule's words found around a verified phrase."""
    total = sum(rarity[word] for word in rule.words)

    def in_place(start: Column) -> Column:
        held = F.lit(0.0)
        for i, word in enumerate(rule.words):
            at = start + i - rule.phrase_start
            held += F.when((at >= 0) & (F.get("words", at) == word), rarity[word] / total).otherwise(0.0)
        return F.least(F.lit(1.0), held)

    return F.coalesce(F.array_max(F.transform(starts, in_place)), F.lit(0.0))
