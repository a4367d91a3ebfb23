"""New reviews, reviewers and products meeting a model that is already saved."""

import glob
import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from support import data_dir, duck

from reviewrec.operators import similar
from reviewrec.operators.fold_in import fold_in
from reviewrec.operators.similar import similar_items
from reviewrec.plans import features, model
from reviewrec.sources import models

RATINGS = "asin string, reviewerID string, overall double, _row_id string"
FEATURES = "asin string, reviewerID string, overall int, asin_index bigint, reviewerID_index bigint"


def test_similar_items_in_blocks(spark):
    draw = np.random.default_rng(2)
    rows = [(int(i), np.float32(draw.integers(0, 4, 3)).tolist()) for i in draw.permutation(200)]  # few directions, so many ties
    items = spark.createDataFrame(rows, "id bigint, features array<float>")
    whole = sorted(map(tuple, similar_items(items).collect()))
    assert whole == sorted(map(tuple, similar_items(items, block_rows=30).collect()))
    doubled = spark.createDataFrame([(i, [2 * x for x in v] if i == 7 else v) for i, v in rows], items.schema)
    assert whole == sorted(map(tuple, similar_items(doubled, block_rows=50).collect()))
    vectors = {i: np.array(v, float) for i, v in rows if any(v)}
    for i, v in vectors.items():
        cosines = sorted((-round(float(v @ w / math.sqrt(v @ v) / math.sqrt(w @ w)), 6), j) for j, w in vectors.items() if j != i)
        assert [(-r[3], r[2]) for r in whole if r[0] == i] == cosines[:3]
    assert similar_items(items.limit(0)).collect() == []
    assert similar_items(spark.createDataFrame([(1, [1.0]), (2, [3.0])], items.schema)).count() == 2


def test_similar_items_are_sought_in_near_blocks_only():
    # Three blocks of directions: around the first axis, next to it, and around the second axis.
    low, high = np.array([[0.9, 0.0], [0.8, 0.3], [0.0, 0.9]]), np.array([[1.0, 0.3], [0.9, 0.6], [0.3, 1.0]])
    asking = pa.RecordBatch.from_pydict({"id": [1, 2], "features": [[2.0, 0.5], [2.0, 0.5]], "block": [0, 0], "least": [980_000, -2_000_000]})
    found = [row for batch in similar._within_reach(np.arange(3), low, high)(iter([asking])) for row in batch.to_pylist()]
    assert [(row["id"], row["block"]) for row in found] == [(1, 1), (2, 1), (2, 2)]


def best_factors(vectors, ratings, reg=0.5):
    """The minimum by trying every set of factors that may differ from 0."""
    rank, best = vectors.shape[1], (np.inf, None)
    a, b = vectors.T @ vectors + reg * len(ratings) * np.eye(rank), vectors.T @ ratings
    for size in range(rank + 1):
        for free in map(list, combinations(range(rank), size)):
            u = np.zeros(rank)
            if free:
                u[free] = np.linalg.solve(a[np.ix_(free, free)], b[free])
            if (u >= 0).all():
                best = min(best, (float(u @ a @ u - 2 * b @ u), tuple(u)))
    return best[1]


def test_folded_factors_are_the_minimum(spark):
    draw = np.random.default_rng(4)
    items = {i: np.float32(draw.gamma(0.5, 2, 5)) for i in range(40)}
    ratings = [(user, int(draw.integers(0, 45)), int(draw.integers(1, 6))) for user in range(60) for _ in range(draw.integers(1, 9))]
    ratings.append((99, 44, 5))
    schema = "reviewerID_index bigint, asin_index bigint, overall int"
    factors = spark.createDataFrame([(i, v.tolist()) for i, v in items.items()], "id bigint, features array<float>")
    once = {r["user_idx"]: r for r in fold_in(spark.createDataFrame(ratings, schema), factors).collect()}
    thrice = {r["user_idx"]: r for r in fold_in(spark.createDataFrame(ratings * 3, schema), factors).collect()}
    assert 99 not in once
    for user in {u for u, i, _ in ratings if i in items}:
        own = [(items[i].astype(float), r) for u, i, r in ratings if u == user and i in items]
        expected = best_factors(np.array([v for v, _ in own]), np.array([r for _, r in own], float))
        assert once[user]["ratings"] == len(own) and thrice[user]["ratings"] == 3 * len(own)
        assert np.abs(np.array(once[user]["features"]) - expected).max() < 1e-6
        assert np.abs(np.array(thrice[user]["features"]) - expected).max() < 1e-6
    assert any(0 in r["features"] for r in once.values())


def test_folded_reviewers_join_the_saved_model(spark, tmp_path):
    d, path = data_dir("sf0.001"), str(tmp_path / "model")
    added = {r["user_idx"]: r["features"] for r in model.fold_in_reviewers(spark, d, path).collect()}
    before = {r["id"]: r["features"] for r in spark.read.parquet(f"{d}/user_factors.parquet").collect()}
    after = {r["id"]: r["features"] for r in models.load_bundle(spark, path).user_factors.collect()}
    assert added and not added.keys() & before.keys() and after.keys() == added.keys() | before.keys()
    assert all(after[i] == v for i, v in before.items())
    assert all(np.allclose(after[i], v, atol=1e-5) for i, v in added.items())


def test_new_reviews_keep_known_indices(spark, tmp_path):
    tables = str(tmp_path)
    known = [("P1", "ann", 5, 7, 3), ("P2", "bob", 4, 2, 40), ("P1", "cas", 1, 7, 5)]
    spark.createDataFrame(known, FEATURES).write.parquet(f"{tables}/features.parquet")
    store = f"{tables}/store"
    features.copy_feature_store(spark, tables, store)
    before = {f: open(f, "rb").read() for f in glob.glob(f"{store}/*/*.parquet")}
    new = [("P9", "dan", 3.9), ("P9", "ann", 2.0), ("P8", "eve", 1.0), ("p8", "eve", 4.0), ("P1", "Dan", 4.0)]
    new += [("P5", "fay", 5.0)] * 20 + [(None, "x", 1.0), ("P1", None, 1.0), ("P1", "x", None), ("P1", "x", math.nan)]
    batch = spark.createDataFrame([(*row, str(i)) for i, row in enumerate(new)], RATINGS)
    added = features.add_reviews(spark, batch, store).collect()
    items = {r["asin"]: r["asin_index"] for r in spark.read.parquet(f"{store}/item_dictionary").collect()}
    users = {r["reviewerID"]: r["reviewerID_index"] for r in spark.read.parquet(f"{store}/user_dictionary").collect()}
    # By number of new reviews, then in binary order; fay's five stars count even where they are dropped.
    assert items == {"P1": 7, "P2": 2, "P5": 8, "P9": 9, "P8": 10, "p8": 11}
    assert users == {"ann": 3, "bob": 40, "cas": 5, "fay": 41, "eve": 42, "Dan": 43, "dan": 44}
    assert all((r["asin_index"], r["reviewerID_index"]) == (items[r["asin"]], users[r["reviewerID"]]) for r in added)
    assert sorted((r["asin"], r["reviewerID"], r["overall"]) for r in added if r["overall"] < 5) == [
        ("P1", "Dan", 4), ("P8", "eve", 1), ("P9", "ann", 2), ("P9", "dan", 3), ("p8", "eve", 4),
    ]
    assert spark.read.parquet(f"{store}/features").count() == len(known) + len(added)
    assert all(open(f, "rb").read() == content for f, content in before.items())
    again = features.add_reviews(spark, batch, store).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, added))


def test_new_reviews_of_the_tables(spark):
    d = data_dir("sf0.01")
    added = features.add_new_reviews(spark, d)
    five, other, rows = duck(d).sql(
        "SELECT count(*) FILTER (overall = 5), count(*) FILTER (overall <> 5), count(*) FROM reviews "
        "WHERE asin IS NOT NULL AND reviewerID IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall)"
    ).fetchall()[0]
    share = 1 / (five // other + 1)
    kept = added.filter("overall = 5").count()
    assert added.count() - kept == other and rows == five + other
    assert abs(kept - five * share) <= 5 * math.sqrt(five * share * (1 - share)) + 5
    known = {r[0]: r[1] for r in duck(d).sql("SELECT asin, min(asin_index) FROM features GROUP BY asin").fetchall()}
    got = {r["asin"]: r["asin_index"] for r in added.select("asin", "asin_index").distinct().collect()}
    assert all(got[a] == known[a] for a in got.keys() & known.keys())
    assert all(i > max(known.values()) for a, i in got.items() if a not in known)
