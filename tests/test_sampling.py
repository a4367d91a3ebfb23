"""Sampling, balancing and splitting: exact sizes, bounds and reproducibility."""

import math
import re

import pytest
from pyspark.sql import functions as F

from support import data_dir
from reviewrec import tables
from reviewrec.operators import classes, sampling
from reviewrec.plans import ratings
from reviewrec.schema import REVIEW_COLUMNS
from reviewrec.tables import ROW_ID


def _bag(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def _reviews(spark, scale="sf0.01"):
    return tables.read(spark, data_dir(scale), "reviews", row_id=True)


@pytest.mark.parametrize("n", [0, 1, 1000, 2999, 3000, 10_000])
def test_sample_n_exact_size_and_distinct_rows(spark, n):
    df = _reviews(spark)
    total = df.count()
    got = sampling.sample_n(df, n, ROW_ID, seed=7)
    ids = [r[ROW_ID] for r in got.select(ROW_ID).collect()]
    assert len(ids) == min(n, total)
    assert len(set(ids)) == len(ids)


def test_sample_n_same_under_any_partitioning(spark):
    a = sampling.sample_n(_reviews(spark), 1000, ROW_ID, seed=3)
    b = sampling.sample_n(_reviews(spark).repartition(13), 1000, ROW_ID, seed=3)
    assert _bag(a.select(ROW_ID)) == _bag(b.select(ROW_ID))
    c = sampling.sample_n(_reviews(spark), 1000, ROW_ID, seed=4)
    assert _bag(a.select(ROW_ID)) != _bag(c.select(ROW_ID))


def test_sample_n_waitlist_fallback_is_exact(spark, monkeypatch):
    # A zero-width wait-list forces the widening path.
    monkeypatch.setattr(sampling, "Z", 0.0)
    got = sampling.sample_n(_reviews(spark), 1234, ROW_ID, seed=1)
    assert got.count() == 1234


def test_sample_n_picks_smallest_draws(spark):
    from reviewrec.functions.random import draw

    df = _reviews(spark).withColumn("_u", draw("sample", 5, ROW_ID))
    want = [r[ROW_ID] for r in df.orderBy("_u", ROW_ID).limit(500).collect()]
    got = [r[ROW_ID] for r in sampling.sample_n(_reviews(spark), 500, ROW_ID, seed=5).collect()]
    assert sorted(want) == sorted(got)


def test_stratum_quotas_laws(spark):
    q = ratings.stratum_quotas(spark, data_dir("sf0.01"), n=1000).collect()
    assert sum(r["quota"] for r in q) == 1000
    total = sum(r["rows"] for r in q)
    for r in q:
        assert r["base"] == (1000 * r["rows"]) // total
        assert r["quota"] - r["base"] in (0, 1)


def test_stratum_quotas_small_table(spark):
    # Strata of 5, 3 and 2 rows; n = 4 gives 2, 1 and 1 rows.
    df = spark.createDataFrame([("a",)] * 5 + [("b",)] * 3 + [("c",)] * 2, "asin string")
    q = {r["asin"]: r["quota"] for r in sampling.stratum_quotas(df, "asin", 4).collect()}
    assert q == {"a": 2, "b": 1, "c": 1}


@pytest.mark.parametrize("n", [1000, 10_000_000])
def test_stratified_sample_meets_quotas(spark, n):
    df = _reviews(spark)
    eligible = df.filter(F.col("asin").isNotNull())
    quotas = {r["asin"]: r["quota"] for r in sampling.stratum_quotas(eligible, "asin", n, seed=11).collect()}
    got = sampling.stratified_sample(df, "asin", n, ROW_ID, seed=11)
    rows = got.select("asin", ROW_ID).collect()
    assert len({r[ROW_ID] for r in rows}) == len(rows) == min(n, eligible.count())
    per = {}
    for r in rows:
        per[r["asin"]] = per.get(r["asin"], 0) + 1
    assert per == {k: v for k, v in quotas.items() if v > 0}


def test_stratified_sample_with_hot_products(spark):
    # Treat every product with 50+ rows as hot to run the map-side path.
    df = _reviews(spark)
    got = sampling.stratified_sample(df, "asin", 700, ROW_ID, seed=2, hot_rows=50)
    assert got.count() == 700
    again = sampling.stratified_sample(df, "asin", 700, ROW_ID, seed=2)
    assert _bag(got.select(ROW_ID)) == _bag(again.select(ROW_ID))


def _within(count, expect, var):
    return abs(count - expect) <= 5 * math.sqrt(var) + 5


def test_sample_fraction_bounds(spark):
    df = _reviews(spark)
    total = df.count()
    got = sampling.sample_fraction(df, 0.3, ROW_ID, seed=9).count()
    assert _within(got, 0.3 * total, total * 0.3 * 0.7)


@pytest.mark.parametrize("ratio_case", [(65, 35, 2), (50, 50, 2), (80, 20, 5), (10, 90, 1), (10, 0, 1)])
def test_imbalance_ratio_small(spark, ratio_case):
    major, minor, ratio = ratio_case
    df = spark.createDataFrame([(5.0,)] * major + [(3.0,)] * minor + [(None,)], "overall double")
    row = classes.class_counts(df).first()
    assert (row["majority_rows"], row["minority_rows"], row["ratio"]) == (major, minor, ratio)


def test_balance_keeps_minority_and_bounds_majority(spark):
    df = _reviews(spark)
    counts = classes.class_counts(df).first()
    m_rows, ratio = counts["majority_rows"], counts["ratio"]
    out = classes.balance(df, ROW_ID, seed=42)
    major = out.filter(F.col("overall") == 5.0).count()
    minor = out.filter(F.col("overall") != 5.0).count()
    assert minor == counts["minority_rows"]
    p = 1 / ratio
    assert _within(major, m_rows * p, m_rows * p * (1 - p))
    assert out.filter(F.col("overall").isNull()).count() == 0


def test_split_is_disjoint_exhaustive_and_stable(spark):
    d = data_dir("sf0.01")
    sides = ratings.train_test_split(spark, d)
    total = tables.read(spark, d, "features").count()
    train = sides.filter(F.col("side") == "train").count()
    assert sides.count() == total
    assert _within(train, 0.8 * total, total * 0.16)
    assert _bag(sides) == _bag(ratings.train_test_split(spark, d))


def test_spread_rows_keeps_content(spark):
    d = data_dir("sf0.01")
    a = ratings.spread_rows(spark, d, partitions=7)
    assert a.rdd.getNumPartitions() == 7
    assert _bag(a) == _bag(tables.read(spark, d, "features"))


@pytest.mark.parametrize("limit", [0, 800 * sampling.HASH_BYTES])
def test_stratified_sample_same_when_ids_are_not_broadcast(spark, monkeypatch, limit):
    df = _reviews(spark)
    a = sampling.stratified_sample(df, "asin", 800, ROW_ID, seed=6)
    monkeypatch.setattr(sampling, "BROADCAST_ID_BYTES", limit)
    b = sampling.stratified_sample(df, "asin", 800, ROW_ID, seed=6)
    assert a.count() == 800
    assert _bag(a) == _bag(b)


def test_stratified_sample_widening_is_exact(spark, monkeypatch):
    # Zero-width wait-lists force every stratum through the widening path.
    df = _reviews(spark)
    want = sampling.stratified_sample(df, "asin", 700, ROW_ID, seed=8)
    monkeypatch.setattr(sampling, "Z", 0.0)
    got = sampling.stratified_sample(df, "asin", 700, ROW_ID, seed=8)
    assert got.count() == 700
    assert _bag(got) == _bag(want)


def _shuffled_columns(df):
    """What every shuffle in the plan carries."""
    execution = df._jdf.queryExecution()
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", execution.explainString(mode))


@pytest.mark.parametrize("job", [
    lambda spark, d: ratings.sample_fraction(spark, d),
    lambda spark, d: ratings.sample_n(spark, d, 100),
    lambda spark, d: ratings.stratified_sample(spark, d, 100),
    lambda spark, d: ratings.approx_sample_n(spark, d, 100),
])
def test_samples_do_not_shuffle_review_text(spark, job):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert not [columns for columns in _shuffled_columns(job(spark, data_dir("sf0.01"))) if "reviewText" in columns]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_approximate_samples(spark):
    d = data_dir("sf0.01")
    reviews = tables.read(spark, d, "reviews").select(*REVIEW_COLUMNS)
    total, named = reviews.count(), reviews.filter("asin is not null").count()
    for job, eligible in ((ratings.approx_sample_n, total), (ratings.approx_stratified_sample, named)):
        got = job(spark, d, n=500)
        assert _within(got.count(), 500, 500 * (1 - 500 / eligible))
        assert not set(_bag(got)) - set(_bag(reviews))
        assert job(spark, d, n=10 * total).count() == eligible
    assert ratings.approx_stratified_sample(spark, d, n=500).filter("asin is null").count() == 0


def test_balance_report_counts_both_tables(spark):
    d = data_dir("sf0.01")
    report = {r[0]: r for r in ratings.balance_report(spark, d).collect()}
    rated = tables.read(spark, d, "reviews").filter("overall is not null")
    before = {r["overall"]: r["count"] for r in rated.groupBy("overall").count().collect()}
    after = {r["overall"]: r["count"] for r in ratings.balance_ratings(spark, d).groupBy("overall").count().collect()}
    key = lambda counts: {str(rating): count for rating, count in counts.items()}
    assert key({rating: r[1] for rating, r in report.items()}) == key(before)
    assert key({rating: r[2] for rating, r in report.items()}) == key(after)
