"""Sources and sinks: gzip JSON-lines reading, stores that refuse to overwrite, samples that replace."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from support import data_dir
from reviewrec.config import new_location
from reviewrec.plans import features, reviews
from reviewrec.sources import reviews as src
from reviewrec.sources.store import Store


def test_gzip_json_lines_parse_like_the_captured_feed(spark, tmp_path):
    d = data_dir("odd")
    lines = spark.read.parquet(f"{d}/review_lines.parquet").dropDuplicates(["file_name", "line_no"]).orderBy("line_no").collect()
    half = len(lines) // 2
    for i, chunk in enumerate((lines[:half], lines[half:])):
        with gzip.open(os.path.join(tmp_path, f"reviews-{i}.json.gz"), "wt", encoding="utf-8", newline="\n") as f:
            for r in chunk:
                f.write(r["value"].replace("\n", " ") + "\n")
    raw = src.read_review_lines(spark, str(tmp_path))
    assert raw.count() == len(lines)
    assert sorted(r["line_no"] for r in raw.collect() if r["file_name"].endswith("reviews-0.json.gz")) == list(range(1, half + 1))
    got = src.read_reviews_json(spark, str(tmp_path))
    want = reviews.parse_reviews(spark, d).dropDuplicates(["file_name", "line_no"])
    assert got.count() == want.count()


def test_review_store_refuses_to_overwrite(spark):
    d = data_dir("sf0.001")
    loc = new_location(spark, "test-store")
    reviews.write_review_store(spark, d, location=loc)
    with pytest.raises(Exception):
        reviews.write_review_store(spark, d, location=loc)
    src.write_reviews(spark.read.parquet(f"{d}/reviews.parquet"), Store(loc), mode="append")
    assert spark.read.parquet(loc).count() == 2 * spark.read.parquet(f"{d}/reviews.parquet").count()


def test_feature_store_refuses_to_overwrite(spark):
    d = data_dir("sf0.001")
    loc = new_location(spark, "test-features")
    features.write_feature_store(spark, d, location=loc)
    with pytest.raises(Exception):
        features.write_feature_store(spark, d, location=loc)


def test_sample_write_replaces_older_output(spark):
    d = data_dir("sf0.001")
    loc = new_location(spark, "test-sample")
    # An older sample at the same place, which the job must replace.
    older = spark.createDataFrame([("OLD", "OLD", 1.0)], "asin string, reviewerID string, overall double")
    src.write_sample(older, loc)
    got = reviews.write_sample(spark, d, location=loc)
    assert got.count() == spark.read.parquet(f"{d}/reviews.parquet").count()
    assert got.filter(F.col("asin") == "OLD").count() == 0
    assert all(f.endswith(".gz.parquet") for f in os.listdir(loc.replace("file:", "")) if f.endswith(".parquet"))


def test_sample_review_store_exact_size(spark):
    d = data_dir("sf0.01")
    got = reviews.sample_review_store(spark, d, n=500)
    assert got.count() == 500
    assert got.filter(F.col("asin").isNull()).count() == 0


def test_ingest_and_sample_is_reproducible(spark):
    d = data_dir("sf0.01")
    a = reviews.ingest_and_sample(spark, d, n=300)
    b = reviews.ingest_and_sample(spark, d, n=300)
    bag = lambda df: sorted(repr(tuple(r)) for r in df.collect())
    assert a.count() == 300
    assert bag(a) == bag(b)
    parsed = {repr(tuple(r)) for r in reviews.parse_reviews(spark, d).select("asin", "reviewerID", "overall").collect()}
    assert all(repr(tuple(r)) in parsed for r in a.collect())


def test_line_numbers_follow_file_order_across_splits(spark, tmp_path):
    # Made-up lines for the test: a plain file large enough to be split into several tasks.
    lines = [f'{{"asin": "P{i:06d}", "overall": {i % 5 + 1}}}' for i in range(20000)]
    (tmp_path / "big.json").write_text("\n".join(lines) + "\n", encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        raw = src.read_review_lines(spark, str(tmp_path / "big.json"))
        assert spark.read.text(str(tmp_path / "big.json")).rdd.getNumPartitions() > 1
        got = {r["line_no"]: r["value"] for r in raw.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {i + 1: v for i, v in enumerate(lines)}


def test_read_sample_reads_every_part(spark):
    d = data_dir("sf0.001")
    loc = new_location(spark, "test-parts")
    triples = spark.read.parquet(f"{d}/reviews.parquet").select("asin", "reviewerID", "overall")
    src.write_sample(triples.repartition(5), loc)
    got = reviews.read_sample(spark, loc)
    bag = lambda df: sorted(repr(tuple(r)) for r in df.collect())
    assert bag(got) == bag(triples)
