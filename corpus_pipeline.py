"""From raw documents to token files for training, in five stages.

1. Documents whose language can't be told are dropped.
2. Of each group of near duplicates one document stays.
3. Documents that quote a benchmark are dropped.
4. Sources are mixed to their target weights; documents may repeat.
5. What is left is encoded and written to token files, in the order of the mix.

Each stage takes (spark, docs, tables_dir), where docs is read from Parquet, and
works on all that the stage before it kept.  All but the last return documents with their columns
unchanged; the last returns where each document stands in the token files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewrec import tables
from reviewrec.config import new_location
from reviewrec.llm.contamination import decontaminate
from reviewrec.llm.languages import fit_languages, keep_identified
from reviewrec.llm.mixing import apply_mix, mix
from reviewrec.llm.near_duplicates import near_duplicates
from reviewrec.llm.token_files import read_token_files, write_token_files


def identify(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose language is known."""
    return keep_identified(docs, fit_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar texts."""
    dropped = near_duplicates(docs).filter("not kept and doc_id is not null").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that quote no benchmark item."""
    return decontaminate(docs, tables.read(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Order the documents for training and repeat them as their source's weight asks."""
    rows = tables.with_file_row_id(docs)
    key = tables.ROW_ID
    return apply_mix(rows, mix(rows, key=key), key).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents' token ids to files, in the order that their Parquet files hold them, and index them."""
    path = new_location(spark, "training-tokens")
    file = F.col("_metadata.file_name")
    # Names are no order: from the 100,000th part on, numbers have more digits.
    order = F.struct(F.regexp_extract(file, r"part-(\d+)", 1).cast("bigint").alias("part"), file.alias("file"), F.col("_metadata.row_index").alias("row"))
    write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path, order=order)
    return read_token_files(spark, path)


STAGES = [
    ("languages", identify),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; what each one keeps is stored for the next."""
    docs = tables.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_location(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
