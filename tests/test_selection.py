"""Choosing model settings and judging recommendations on rows put aside."""

import math

import numpy as np
from support import data_dir

from reviewrec.operators import factors
from reviewrec.plans import selection
from reviewrec.sources import models

SCHEMA = "asin string, reviewerID string, overall int, asin_index bigint, reviewerID_index bigint, _row_id string"


def ratings(spark, rows):
    return spark.createDataFrame([(f"P{i}", f"A{u}", r, i, u, str(n)) for n, (u, i, r) in enumerate(rows)], SCHEMA)


def planted(users=40, items=25):
    draw = np.random.default_rng(6)
    taste, kind = draw.gamma(1, 1, (users, 2)), draw.gamma(1, 1, (items, 2))
    return [(u, i, int(np.clip(round(float(taste[u] @ kind[i]) + 1), 1, 5))) for u in range(users) for i in range(items) if draw.random() < 0.6]


def test_tuned_model_is_saved_and_chosen_by_the_check_rows(spark, tmp_path):
    path, df = str(tmp_path / "model"), ratings(spark, planted())
    got = selection.tune(df, path, ranks=(2, 3), regs=(0.1, 2.0), max_iter=5, num_blocks=2).collect()
    assert [(r["rank"], r["reg"]) for r in got] == [(2, 0.1), (2, 2.0), (3, 0.1), (3, 2.0)]
    assert len({r["scored_rows"] for r in got}) == 1 and got[0]["scored_rows"] > 50
    best = min(got, key=lambda r: (r["check_rmse"], r["rank"], -r["reg"]))
    assert [r for r in got if r["chosen"]] == [best] and best["reg"] == 0.1
    assert [r["test_rmse"] is not None for r in got] == [r["chosen"] for r in got]
    # The saved model gives the same error on the rows that no training saw.
    saved = models.load_bundle(spark, path)
    test = selection.sampling.split(df, "_row_id").filter("side = 'test'")
    again = factors.rmse(factors.predict(test, saved.user_factors, saved.item_factors, cold_start="drop")).first()["rmse"]
    assert math.isclose(again, best["test_rmse"], rel_tol=1e-9)
    assert len(saved.user_factors.first()["features"]) == best["rank"]


def test_choice_ignores_test_rows(spark, tmp_path):
    df = ratings(spark, planted())
    test = selection.sampling.split(df, "_row_id")
    changed = test.withColumn("overall", selection.F.when(test["side"] == "test", 1).otherwise(test["overall"])).drop("side")
    few = {"ranks": (2,), "regs": (0.1, 2.0), "max_iter": 3, "num_blocks": 2}
    one, two = (selection.tune(d, str(tmp_path / name), **few).collect() for d, name in ((df, "a"), (changed, "b")))
    assert [tuple(r)[:5] for r in one] == [tuple(r)[:5] for r in two]
    assert [r["test_rmse"] for r in one] != [r["test_rmse"] for r in two]


def test_tuning_without_ratings(spark, tmp_path):
    got = selection.tune(ratings(spark, []), str(tmp_path / "model")).collect()
    assert [(r["rank"], r["reg"]) for r in got if r["chosen"]] == [(5, 0.5)]
    assert all(r["scored_rows"] == 0 and r["check_rmse"] is None and r["test_rmse"] is None for r in got)


def test_hit_rates(spark):
    # Products 1, 2 and 3 have the most train rows; 4 ties with 3 and comes later.
    train = ratings(spark, [(1, 1, 5), (2, 1, 5), (3, 1, 4), (1, 2, 3), (2, 2, 1), (3, 3, 5), (4, 4, 5)])
    test = ratings(spark, [(1, 3, 5), (1, 9, 5), (2, 4, 2), (2, 4, 3), (3, 9, 5), (8, 1, 5)])
    recommended = spark.createDataFrame([(2, 4), (2, 1), (3, 1), (1, 8), (8, 1)], "user_idx bigint, item_idx bigint")
    assert {tuple(r) for r in selection.hit_rates(train, test, recommended).collect()} == {("model", 3, 1, 1 / 3), ("most_reviewed", 3, 1, 1 / 3)}
    nobody = selection.hit_rates(train, test.limit(0), recommended).collect()
    assert {tuple(r) for r in nobody} == {("model", 0, 0, None), ("most_reviewed", 0, 0, None)}


def test_hit_rate_of_the_tables(spark):
    got = selection.top_three_hit_rate(spark, data_dir("sf0.001")).collect()
    assert [r["method"] for r in got] == ["model", "most_reviewed"]
    assert got[0]["reviewers"] == got[1]["reviewers"] > 0
    assert all(0 <= r["hits"] <= r["reviewers"] and r["hit_rate"] == r["hits"] / r["reviewers"] for r in got)
