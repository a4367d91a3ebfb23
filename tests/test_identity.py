"""Seeded jobs give the same rows when a table is copied or written to other files."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewrec.operators.identity import with_content_id
from reviewrec.plans import ratings
from reviewrec.plans.reviews import sample_review_store
from reviewrec.schema import REVIEW_COLUMNS
from reviewrec.tables import ROW_ID


def bag(df):
    return Counter(map(str, df.collect()))


@pytest.fixture(scope="module")
def layouts(spark, tmp_path_factory):
    """The same small reviews, some repeated, in one file and in five; made up for the test."""
    fields = [F.when(F.col("id") % 7 > 0, F.concat(F.lit("p"), F.col("id") % 5)).alias("asin"), F.concat(F.lit("r"), "id").alias("reviewerID")]
    fields += [F.lit(None).cast("string").alias(c) for c in ("reviewerName", "reviewText", "summary")]
    fields += [(F.col("id") % 5 + 1).cast("double").alias("overall"), F.lit(0).cast("bigint").alias("unixReviewTime"), F.lit(True).alias("verified")]
    fields += [F.lit(None).cast("int").alias("vote"), F.lit(None).cast("string").alias("image"), F.create_map(F.lit("Size:"), F.lit(None).cast("string")).alias("style")]
    rows = spark.range(400).select(fields)
    rows = rows.unionByName(rows.filter("reviewerID < 'r2'")).unionByName(rows.filter("reviewerID = 'r3'").crossJoin(spark.range(300)).drop("id"))
    folders = []
    for parts in (1, 5):
        folders.append(str(tmp_path_factory.mktemp("layout")))
        rows.repartition(parts).write.parquet(f"{folders[-1]}/reviews.parquet")
    return folders


def test_ids_are_unique(spark, layouts):
    df = spark.read.parquet(f"{layouts[1]}/reviews.parquet").select(*REVIEW_COLUMNS)
    got = with_content_id(df.withColumn(ROW_ID, F.concat_ws(":", "reviewerID", F.monotonically_increasing_id())))
    assert got.count() == got.select(ROW_ID).distinct().count() == df.count()


@pytest.mark.parametrize("job", [
    ratings.sample_fraction,
    ratings.balance_ratings,
    lambda spark, folder: ratings.sample_n(spark, folder, 100),
    lambda spark, folder: ratings.stratified_sample(spark, folder, 100),
    lambda spark, folder: sample_review_store(spark, folder, 100),
])
def test_layout_does_not_matter(spark, layouts, job):
    first, second = (bag(job(spark, folder)) for folder in layouts)
    assert first == second and first
