"""Loading review files as they land, each source line once.

A load keeps these tables side by side::

    <path>/reviews/    the review store: the eleven fields, and where each review comes from
    <path>/products/   per product the number of reviews and the sum of their ratings
    <path>/rejected/   lines that are no valid review, with their place and text
    <path>/ledger/     per landed file how many lines it brought, and what became of them

Files are loaded in steps, in the order in which they landed.  A step writes
a new part of each table, the ledger's last and as one file, and counts as done
once that stands.  Only parts that the ledger names are read, so what a step
left behind that was cut short is passed over, and the next run does that step
again.  A load can be stopped anywhere.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import path_exists
from ..schema import REVIEW_COLUMNS
from .reviews import VALID, parse_all

SOURCE_LINE = ("file_name", "line_no")
LEDGER_COLUMNS = ("landing_id", "lines", "repeated", "stored", "rejected")
# Landed files in one step.
STEP_FILES = 500


def _ledger(spark: SparkSession, path: str) -> DataFrame | None:
    """The ledger with the part that each file went to; None before the first step is done."""
    if not path_exists(spark, f"{path}/ledger"):
        return None
    try:
        return spark.read.parquet(f"{path}/ledger/*")
    except AnalysisException:  # the first step was stopped while it wrote its part
        return None


def _table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The parts of a table that finished steps wrote."""
    parts = _ledger(spark, path).select("part").distinct().collect()
    return spark.read.parquet(*(f"{path}/{table}/{row[0]}" for row in parts))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """One row per landed file: lines = repeated + stored + rejected."""
    ledger = _ledger(spark, path)
    if ledger is None:
        return spark.createDataFrame([], ", ".join(f"{name} bigint" for name in LEDGER_COLUMNS))
    return ledger.select(*LEDGER_COLUMNS)


def read_loaded(spark: SparkSession, path: str) -> DataFrame:
    """The eleven fields of all stored reviews."""
    return _table(spark, path, "reviews").select(*REVIEW_COLUMNS)


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    """The lines that were set aside: landing_id, file_name, line_no and value."""
    return _table(spark, path, "rejected").select("landing_id", *SOURCE_LINE, "value")


def read_product_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Every product's number of rated reviews and their mean rating, from the sums that each step left."""
    if read_ledger(spark, path).isEmpty():
        return spark.createDataFrame([], "asin string, reviews bigint, average_rating double")
    sums = _table(spark, path, "products").groupBy("asin").agg(F.sum("reviews").alias("reviews"), F.sum("total").alias("total"))
    return sums.select("asin", "reviews", (F.col("total") / F.col("reviews")).alias("average_rating"))


def load_landings(lines: DataFrame, path: str, step_files: int = STEP_FILES, steps: int | None = None) -> DataFrame:
    """Load the files in ``lines`` that landed after those in the ledger; returns the whole ledger.

    ``lines`` has landing_id, file_name, line_no and value.  A source line is
    a file name and a line number, and belongs to the first file that captures
    it; later captures count as repeated, whatever their text.  Rows equal in
    landing_id and source line are one capture.  At most ``steps`` steps are
    made, all that there is to load by default.
    """
    spark = lines.sparkSession
    while steps is None or steps > 0:
        last = read_ledger(spark, path).agg(F.max("landing_id")).first()[0]
        fresh = lines if last is None else lines.filter(F.col("landing_id") > last)
        files = [row[0] for row in fresh.select("landing_id").distinct().orderBy("landing_id").limit(step_files).collect()]
        if not files:
            break
        _load_step(fresh.filter(F.col("landing_id") <= files[-1]), path, first=files[0], repeats_possible=last is not None)
        steps = None if steps is None else steps - 1
    return read_ledger(spark, path)


def _load_step(lines: DataFrame, path: str, first: int, repeats_possible: bool) -> None:
    """Load some landed files, of which ``first`` is the earliest."""
    spark, part = lines.sparkSession, f"from-{first}-{uuid.uuid4().hex}"
    # The only shuffle of the text; what follows keeps to its partitioning.
    captures = lines.select("landing_id", *SOURCE_LINE, "value").repartition(*SOURCE_LINE).dropDuplicates(["landing_id", *SOURCE_LINE])
    nth = F.row_number().over(Window.partitionBy(*SOURCE_LINE).orderBy("landing_id"))
    captures = captures.withColumn("_new", nth == 1)
    if repeats_possible:
        known = _table(spark, path, "reviews").select(*SOURCE_LINE).unionByName(_table(spark, path, "rejected").select(*SOURCE_LINE))
        captures = captures.join(known.withColumn("_known", F.lit(True)), list(SOURCE_LINE), "left").withColumn("_new", F.col("_new") & F.col("_known").isNull())
    # Kept for the four writes; a lost executor's share is worked out again from the files.
    parsed = parse_all(captures, keep=("landing_id", *SOURCE_LINE, "value", "_new")).persist(StorageLevel.MEMORY_AND_DISK)
    valid = F.col(VALID)
    parsed.filter(F.col("_new") & valid).select(*REVIEW_COLUMNS, "landing_id", *SOURCE_LINE).write.parquet(f"{path}/reviews/{part}")
    rated = parsed.filter(F.col("_new") & valid & F.col("asin").isNotNull() & F.col("overall").isNotNull() & ~F.isnan("overall"))
    rated.groupBy("asin").agg(F.count("*").alias("reviews"), F.sum("overall").alias("total")).write.parquet(f"{path}/products/{part}")
    parsed.filter(F.col("_new") & ~valid).select("landing_id", *SOURCE_LINE, "value").write.parquet(f"{path}/rejected/{part}")
    parsed.groupBy("landing_id").agg(
        F.count("*").alias("lines"), F.count_if(~F.col("_new")).alias("repeated"),
        F.count_if(F.col("_new") & valid).alias("stored"), F.count_if(F.col("_new") & ~valid).alias("rejected"),
    ).withColumn("part", F.lit(part)).coalesce(1).write.parquet(f"{path}/ledger/{part}")
    parsed.unpersist()
