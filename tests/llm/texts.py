"""Made-up texts and small helpers for the tests of the text operators."""

import random

WORDS = "the river old stone bridge over water runs toward green hills where morning light finds quiet farms and winding roads".split()

# Null, empty, blank, one-word and very long texts, controls and characters outside ASCII.
ODD_TEXTS = [None, "", " \n\t ", "word", "Ünïcode ΣΑΣ 日本語 🙂", "a\x00b \x1c c", "long " * 30_000, "..., !!!"]


def prose(seed, words=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(words))


def rows_by_id(df):
    return {row["doc_id"]: row for row in df.collect()}
