"""Helpers that several text operators share."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ensure_checkpointing

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Byte tables over UTF-8.  ASCII_LOWER lower-cases A-Z and leaves everything
# else, so letters outside ASCII keep their case.
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# WORDS_ONLY also turns every ASCII character but letters and digits into a
# space, so ``split()`` gives the words; bytes from 128 on belong to words.
WORDS_ONLY = bytes(
    low if low >= 128 or chr(low).isalnum() else 32 for low in ASCII_LOWER
)


def lower_ascii(text):
    """The column with A-Z in lower case and all other characters unchanged."""
    return F.translate(text, UPPER, UPPER.lower())


def text_bytes(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8; null counts as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    ensure_checkpointing(df.sparkSession)
    return df.checkpoint(eager=True)
