"""Encoding many texts with a tokenizer, each distinct word only once.

Tokenizers of the supported kind split a text at white space before anything
else, and a word takes at most the one space before it along.  So a text's
token ids are the ids of its words, one after the other, and most words of a
text have been encoded before.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Words remembered by a worker; when there are more, it forgets the rare ones.
MAX_WORDS = 300_000
# New words encoded at a time, and how many of them the tokenizer gets as one text.
NEW_WORDS, JOINED_WORDS = 2_000, 50
# Texts are encoded in groups of about this many characters.
GROUP_CHARS = 2_000_000


def tokenizer_json(path: str) -> str:
    """The tokenizer's definition, from a local file or from one that only Spark can read."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as file:
            return file.read()
    return SparkSession.active().read.text(path, wholetext=True).first()[0]


class PieceEncoder:
    """Token ids of texts by a tokenizers definition, without added special tokens.

    A word with white space other than single spaces around it, and a text
    with the string of a special token, are left to the tokenizer as a whole.
    """

    def __init__(self, definition: str, max_words: int = MAX_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.max_words = max_words
        self.starters = self._starters(definition)
        self.index: dict[str, int] = {}
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(0, np.int64)
        # How often a word was met.
        self.uses = np.zeros(0, np.int64)

    @staticmethod
    @lru_cache(maxsize=1)
    def shared(definition: str) -> PieceEncoder:
        """One encoder per worker process, so that later tasks know the words of earlier ones."""
        return PieceEncoder(definition)

    def _starters(self, definition: str) -> np.ndarray | None:
        """For every id whether its token begins with a space; None if that doesn't tell where words start."""
        if '"ByteLevel"' not in json.dumps(json.loads(definition).get("pre_tokenizer")) or any(" " in token for token in self.special):
            return None
        vocabulary = self.tokenizer.get_vocab()
        starters = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        # Byte-level tokens write a space as this letter, and nothing else.
        starters[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        return starters

    def _forget(self):
        """Keep the words met more than once, at most about half of what fits."""
        half = self.max_words // 2
        least = np.partition(self.uses, -half)[-half] if 0 < half < len(self.uses) else 0
        keep = self.uses > max(1, least)
        place = np.cumsum(keep) - 1
        self.index = {word: int(place[number]) for word, number in self.index.items() if number >= 0 and keep[number]}
        self.ids = self.ids[np.repeat(keep, self.lengths)]
        self.lengths, self.uses = self.lengths[keep], self.uses[keep] // 2
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _learn(self, words: list[str]):
        """Encode new words; -1 marks those that only their whole text can settle."""
        plain = [w for w in words if w.strip() and not w[-1].isspace() and not w.lstrip(" ")[0].isspace()]
        # A word that starts a text is kept with a space before it, any other
        # word without; the tokenizer needs it the other way round.
        plain.sort(key=lambda w: w[0] == " ")
        inner = bisect_left(plain, True, key=lambda w: w[0] == " ")
        found = [self._joined(plain[at : min(at + NEW_WORDS, inner)]) for at in range(0, inner, NEW_WORDS)]
        found += [self._each([w[1:] for w in plain[at : at + NEW_WORDS]]) for at in range(inner, len(plain), NEW_WORDS)]
        self.index.update(dict.fromkeys(words, -1))
        self.index.update(zip(plain, range(len(self.lengths), len(self.lengths) + len(plain))))
        self.ids = np.concatenate((self.ids, *(ids for ids, _ in found)))
        self.lengths = np.concatenate((self.lengths, *(lengths for _, lengths in found)))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.uses = np.concatenate((self.uses, np.zeros(len(plain), np.int64)))

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths

    def _joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_each`` for words with a space before each; many are encoded as one text if their ids can be told apart."""
        if self.starters is not None:
            ids, _ = self._each([" " + " ".join(words[at : at + JOINED_WORDS]) for at in range(0, len(words), JOINED_WORDS)])
            first = np.flatnonzero(self.starters[ids])
            if len(first) == len(words) and first[0] == 0:
                return ids, np.diff(first, append=len(ids))
        return self._each([" " + word for word in words])

    def _words(self, texts: list[str | None]):
        """Each text, and the numbers of its words, or None where it must be encoded whole."""
        if len(self.index) > self.max_words:
            self._forget()
        plain = [bool(text) and not any(token in text for token in self.special) for text in texts]
        split = pc.split_pattern(pa.array([text if known else "" for text, known in zip(texts, plain)], pa.large_string()), " ")
        ends = split.offsets.to_numpy()
        coded = split.flatten().dictionary_encode()
        words, places = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        first = [" " + words[place] for place in places[ends[:-1]]]
        new = set(words).union(first).difference(self.index)
        if new:
            self._learn(list(new))
        numbers = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))[places]
        numbers[ends[:-1]] = [self.index[word] for word in first]
        self.uses += np.bincount(numbers[numbers >= 0], minlength=len(self.uses))
        for text, known, start, end in zip(texts, plain, ends, ends[1:]):
            yield text, numbers[start:end] if known and numbers[start:end].min() >= 0 else None

    def _groups(self, texts: list[str | None]):
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text or "")
            if size >= GROUP_CHARS:
                yield group
                group, size = [], 0
        if group:
            yield group
        # The worker may wait long for its next texts, beside others that need the memory.
        pa.default_memory_pool().release_unused()

    def encode(self, texts: list[str | None]):
        """The token ids of each text; none for null and empty texts."""
        for group in self._groups(texts):
            for text, numbers in self._words(group):
                if numbers is None:
                    yield self._whole(text or "")
                    continue
                lengths = self.lengths[numbers]
                shift = self.starts[numbers] - (np.cumsum(lengths) - lengths)
                yield self.ids[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))]

    def counts(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text."""
        return [
            len(self._whole(text or "")) if numbers is None else int(self.lengths[numbers].sum())
            for group in self._groups(texts)
            for text, numbers in self._words(group)
        ]
