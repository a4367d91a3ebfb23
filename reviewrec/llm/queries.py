"""The text operators applied to a folder of tables.

Every job takes a SparkSession and the folder, reads ``documents`` whole (and
``benchmark`` or ``labels`` where named) and returns one row per document
unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..config import new_location
from .contamination import benchmark_matches, words_hit
from .conversation_trie import conversation_trie
from .embeddings import embedding_duplicates
from .exact_duplicates import exact_duplicates
from .filter_audit import audit_filters
from .languages import fit_languages, identify_languages
from .licences import licences
from .mixing import mix
from .near_duplicates import near_duplicates
from .passages import repeated_passages
from .token_counts import token_counts
from .token_files import read_token_files, write_token_files
from .toxicity import fit_toxicity, score_toxicity

TOXIC_FROM = 0.7
LONGEST_CONTEXT = 2048


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read(spark, tables_dir, "documents")


def _fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, for keeping some out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _tokenizer(name: str) -> str:
    """A file in the folder of tokenizers, which TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def licence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and statements in every document."""
    return licences(_documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix(_documents(spark, tables_dir)).select("doc_id", "size", "source_size", "target", "taken", "source", "positions")


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items quoted in every document, and how many of its words they cover."""
    found = benchmark_matches(_documents(spark, tables_dir), tables.read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        words_hit(F.col("spans")).alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "longest_match",
    )


def token_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2,048."""
    counts = token_counts(_documents(spark, tables_dir), _tokenizer("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LONGEST_CONTEXT)


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files, and say from these where each document stands in them."""
    path = new_location(spark, "token-files")
    write_token_files(_documents(spark, tables_dir), _tokenizer("byte_bpe_50k.json"), path)
    return read_token_files(spark, path)


def shared_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that documents share with earlier ones, one row per passage."""
    return repeated_passages(_documents(spark, tables_dir))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by similar texts, on shingles of four words."""
    return near_duplicates(_documents(spark, tables_dir), size=4)


def exact_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal text; the newest, with the largest id, stays."""
    return exact_duplicates(_documents(spark, tables_dir))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on two thirds of the labelled ones."""
    docs = _documents(spark, tables_dir)
    held_out = _fold(3) == 1
    labels = tables.read(spark, tables_dir, "labels").filter(~held_out).select("doc_id", "toxic")
    model = fit_toxicity(docs, labels)
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by filters fitted on four fifths of them."""
    docs = _documents(spark, tables_dir)
    held_out = _fold(5) == 0
    filters = fit_languages(docs.filter(~held_out))
    return identify_languages(docs, filters).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def embedding_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of linked vectors in ``embeddings``, one row per vector."""
    return embedding_duplicates(tables.read(spark, tables_dir, "embeddings"))


def filter_audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each quality filter removes from every source, for all orders of the filters."""
    return audit_filters(_documents(spark, tables_dir), tables.read(spark, tables_dir, "labels"))


def conversation_trie_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree of beginnings shared by all ``conversations``, one row per node."""
    return conversation_trie(tables.read(spark, tables_dir, "conversations"))
