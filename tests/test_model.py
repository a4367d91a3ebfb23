"""Training, saving, loading and scoring: laws that hold whatever the learned values."""

import math

import pytest
from pyspark.sql import functions as F

from support import data_dir
from reviewrec.config import new_location
from reviewrec.operators import factors
from reviewrec.plans import model
from reviewrec.sources import models


def test_train_als_laws(spark):
    d = data_dir("sf0.01")
    feats = spark.read.parquet(f"{d}/features.parquet")
    rows = model.train_als(spark, d).collect()
    users = {r["reviewerID_index"] for r in feats.select("reviewerID_index").distinct().collect()}
    items = {r["asin_index"] for r in feats.select("asin_index").distinct().collect()}
    assert {r["id"] for r in rows if r["side"] == "user"} == users
    assert {r["id"] for r in rows if r["side"] == "item"} == items
    assert len(rows) == len(users) + len(items)
    for r in rows:
        assert len(r["features"]) == 5
        assert all(math.isfinite(x) and x >= 0 for x in r["features"])


def test_train_is_reproducible_for_a_seed(spark):
    d = data_dir("sf0.001")
    a = sorted((r["side"], r["id"], tuple(r["features"])) for r in model.train_als(spark, d, seed=3).collect())
    b = sorted((r["side"], r["id"], tuple(r["features"])) for r in model.train_als(spark, d, seed=3).collect())
    assert a == b


def test_train_and_evaluate_laws(spark):
    d = data_dir("sf0.01")
    r = model.train_and_evaluate(spark, d).first()
    n = spark.read.parquet(f"{d}/features.parquet").count()
    assert r["train_rows"] + r["test_rows"] == n
    assert r["scored_rows"] + r["dropped_rows"] == r["test_rows"]
    assert abs(r["train_rows"] - 0.8 * n) <= 5 * math.sqrt(n * 0.16) + 5
    assert r["rmse"] is not None and r["rmse"] > 0


def test_split_sides_match_dropped_rows(spark):
    d = data_dir("sf0.01")
    sides = {r["side"]: r for r in model.split_rating_sides(spark, d).collect()}
    assert sides["train"]["test_only_users"] == 0
    assert sides["train"]["rows"] + sides["test"]["rows"] == spark.read.parquet(f"{d}/features.parquet").count()


def _planted(spark):
    # Made-up ratings for the test: two groups by id parity, 5 within a group, 1 across.
    rows = []
    for u in range(200):
        for i in range(100):
            h = (u * 7919 + i * 104729) % 1000
            if h < 300:
                rows.append((u, i, 5.0 if u % 2 == i % 2 else 1.0))
    return spark.createDataFrame(rows, "reviewerID_index long, asin_index long, overall double")


def test_planted_low_rank_is_learned(spark):
    data = _planted(spark).withColumn("_row_id", F.concat_ws(":", "reviewerID_index", "asin_index"))
    from reviewrec.operators.sampling import split

    sides = split(data, "_row_id", (0.8, 0.2), 42)
    train = sides.filter("side = 'train'")
    test = sides.filter("side = 'test'")
    m = factors.train(train, seed=42)
    err = factors.rmse(factors.predict(test, m.userFactors, m.itemFactors, cold_start="drop")).first()["rmse"]
    mean = train.agg(F.avg("overall")).first()[0]
    base = test.agg(F.sqrt(F.avg(F.pow(F.col("overall") - F.lit(mean), 2)))).first()[0]
    assert err < 0.6 * base
    top = factors.top_k(m, train.select("reviewerID_index").distinct(), 3).collect()
    assert all(r["user_idx"] % 2 == r["item_idx"] % 2 for r in top)


def test_bundle_round_trip_scores_identically(spark):
    d = data_dir("sf0.01")
    uf = spark.read.parquet(f"{d}/user_factors.parquet")
    itf = spark.read.parquet(f"{d}/item_factors.parquet")
    feats = spark.read.parquet(f"{d}/features.parquet")
    users, items = model.store_dictionaries(feats)
    path = new_location(spark, "test-bundle")
    models.save_factors_bundle(spark, uf, itf, users, items, path)
    with pytest.raises(Exception):
        models.save_factors_bundle(spark, uf, itf, users, items, path)
    b1, b2 = models.load_bundle(spark, path), models.load_bundle(spark, path)
    before = factors.predict(feats, uf, itf, cold_start="drop").select("reviewerID_index", "asin_index", "prediction")
    after1 = factors.predict(feats, b1.user_factors, b1.item_factors, cold_start="drop").select("reviewerID_index", "asin_index", "prediction")
    after2 = factors.predict(feats, b2.user_factors, b2.item_factors, cold_start="drop").select("reviewerID_index", "asin_index", "prediction")
    key = lambda df: sorted(tuple(r) for r in df.collect())
    assert key(before) == key(after1) == key(after2)


def test_retrain_from_store_laws(spark):
    d = data_dir("sf0.01")
    r = model.retrain_from_store(spark, d).first()
    assert r["train_rows"] + r["test_rows"] == r["feature_rows"]
    assert r["scored_rows"] + r["dropped_rows"] == r["test_rows"]


def test_top_k_is_exact_under_massive_ties(spark):
    # Made-up factors for the test: forty identical item vectors, forty more
    # at half the score, and a zero user vector that ties with every item.
    items = [(i, [1.0, 0.0, 0.0, 0.0, 0.0]) for i in range(40)] + [(40 + i, [0.5, 0.0, 0.0, 0.0, 0.0]) for i in range(40)]
    users = [(0, [1.0, 0.0, 0.0, 0.0, 0.0]), (1, [0.0, 0.0, 0.0, 0.0, 0.0]), (2, [0.0, 1.0, 0.0, 0.0, 0.0])]
    uf = spark.createDataFrame(users, "id long, features array<float>")
    itf = spark.createDataFrame(items, "id long, features array<float>")
    m = models.from_factors(spark, uf, itf)
    got = factors.top_k(m, uf.select(F.col("id").alias("reviewerID_index")), 3).collect()
    assert sorted((r["user_idx"], r["rank"], r["item_idx"]) for r in got) == [(u, r + 1, r) for u in range(3) for r in range(3)]


def test_dictionary_matches_string_indexer(spark):
    from pyspark.ml.feature import StringIndexer

    from reviewrec.plans import features

    d = data_dir("odd")
    ratings = features.usable_ratings(spark.read.parquet(f"{d}/reviews.parquet"))
    ours = {r["user_id"]: r["user_idx"] for r in features.fit_user_dictionary_on(ratings).collect()}
    indexer = StringIndexer(inputCol="reviewerID", outputCol="idx", stringOrderType="frequencyDesc").fit(ratings)
    theirs = {label: i for i, label in enumerate(indexer.labels)}
    assert ours == theirs


def test_rmse_matches_regression_evaluator(spark):
    from pyspark.ml.evaluation import RegressionEvaluator

    d = data_dir("sf0.01")
    feats = spark.read.parquet(f"{d}/features.parquet")
    uf = spark.read.parquet(f"{d}/user_factors.parquet")
    itf = spark.read.parquet(f"{d}/item_factors.parquet")
    scored = factors.predict(feats, uf, itf, cold_start="drop").withColumn("overall", F.col("overall").cast("double"))
    ours = factors.rmse(scored).first()["rmse"]
    theirs = RegressionEvaluator(metricName="rmse", labelCol="overall", predictionCol="prediction").evaluate(scored)
    assert abs(ours - theirs) < 1e-9
