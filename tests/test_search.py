"""Each user's best items, against all scores."""

import numpy as np
import pytest

from reviewrec.operators import search


def table(spark, name, vectors):
    return spark.createDataFrame([(i, vector.tolist()) for i, vector in enumerate(vectors)], f"{name} bigint, features array<float>")


@pytest.mark.parametrize("width, sign", [(5, 0.0), (3, 0.5), (10, 0.5)])
def test_best_items_match_all_scores(spark, monkeypatch, width, sign):
    # Made-up factors for the test.  Small cells and groups, as large tables have them.
    for name, value in {"CELL_USERS": 20, "GROUP_USERS": 50, "GROUP_ITEMS": 40, "FEW_USERS": 4, "FEW_ITEMS": 8}.items():
        monkeypatch.setattr(search, name, value)
    draw = np.random.default_rng(width)
    users, items = (np.round(draw.random((n, width)) - sign, 2).astype(np.float32) for n in (600, 900))
    users[:3], items[300:600] = 0, items[:300]
    got = search.best_items(table(spark, "user_idx", users), table(spark, "item_idx", items), 4).collect()
    found = {(r["user_idx"], r["rank"]): (r["item_idx"], r["score"]) for r in got}
    scores = np.zeros((600, 900))
    for i in range(width):
        scores += users[:, i, None].astype(float) * items[:, i].astype(float)
    best = np.argsort(-scores, axis=1, kind="stable")[:, :4]
    assert found == {(u, r + 1): (i, scores[u, i]) for u in range(600) for r, i in enumerate(best[u].tolist())}


def test_few_items_are_scored(monkeypatch):
    # Made-up factors for the test.
    draw = np.random.default_rng(1)
    users, items = draw.random((4000, 5)), draw.random((20_000, 5))
    scored, score = [], search._score
    monkeypatch.setattr(search, "_score", lambda some, vectors, ids, k: scored.append(len(some) * len(ids)) or score(some, vectors, ids, k))
    directions = users / np.linalg.norm(users, axis=1, keepdims=True)
    assert sum(len(row) for row, _, _ in search._search(users, directions, items, np.arange(20_000), 3)) == 12_000
    assert sum(scored) < 0.02 * len(users) * len(items)


def test_no_users_or_items(spark):
    some, none = table(spark, "user_idx", np.ones((2, 2))), table(spark, "item_idx", np.ones((0, 2)))
    assert search.best_items(some, none, 3).count() == 0
    assert search.best_items(some.limit(0), some.withColumnRenamed("user_idx", "item_idx"), 3).count() == 0
