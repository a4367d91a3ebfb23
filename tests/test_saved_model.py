"""Answering from a saved model, and matching requests with responses."""

import datetime as dt
import os
import shutil

import pytest

from reviewrec.operators.responses import match_requests
from reviewrec.plans import serving


def small_tables(spark, folder):
    """Two trained reviewers, an untrained one, and products of which one has no name."""
    tables = {
        "features": ("asin string, reviewerID string, overall int, asin_index bigint, reviewerID_index bigint", [
            ("P1", "ann", 5, 1, 10), ("P2", "bob", 4, 2, 11), ("P3", "cas", 3, 3, 12), ("P0", "ann", 3, 3, 19),
        ]),
        "user_factors": ("id bigint, features array<float>", [(10, [1.0, 0.0]), (11, [0.0, 2.0])]),
        "item_factors": ("id bigint, features array<float>", [(1, [0.5, 0.1]), (2, [0.5, 0.3]), (3, [0.2, 0.4]), (4, [9.0, 9.0])]),
        "request_log": ("topic_partition int, msg_offset bigint, ts timestamp, value string", [
            (0, i, dt.datetime(2026, 11, 1), value) for i, value in enumerate(['"ann"', '"ann"', '"cas"', '"dan"', "no json"])
        ]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_answers_need_only_the_saved_model(spark, tmp_path):
    small_tables(spark, tmp_path)
    model = str(tmp_path / "model")
    serving.save_serving_model(spark, str(tmp_path), model)
    for name in ("features", "user_factors", "item_factors"):
        shutil.rmtree(tmp_path / f"{name}.parquet")
    got = serving.recommend_from_saved_model(spark, str(tmp_path), model, k=2)
    expected = {
        ("ann", "ok", 1, "P1", 0.5), ("ann", "ok", 2, "P2", 0.5),  # equal scores: the smaller index first
        ("cas", "cold_user", None, None, None), ("dan", "unknown_user", None, None, None),
    }
    assert {(*r[:4], r[4] and round(r[4], 5)) for r in got.collect()} == expected
    named = serving.recommend_from_saved_model(spark, str(tmp_path), model, user_ids=["bob"]).orderBy("rank").collect()
    # P0 and P3 share an index, which is decoded to the smaller name.
    assert [r["item_id"] for r in named] == ["P0", "P2", "P1"]
    shutil.rmtree(os.path.join(model, "item_dictionary"))
    with pytest.raises(FileNotFoundError, match="item_dictionary"):
        serving.recommend_from_saved_model(spark, str(tmp_path), model)


def test_requests_matched_with_responses(spark):
    start = dt.datetime(2026, 11, 1)
    at = lambda seconds: start + dt.timedelta(seconds=seconds)
    coords = "topic_partition int, msg_offset bigint, ts timestamp"
    requests = [(0, i, start, user) for i, user in enumerate(["a", "b", "c", "d", None, "e"])] + [(0, 0, start, "a")]
    responses = [
        (1, 1, at(300), "0-0"), (1, 1, at(300), "0-0"),  # in time, delivered twice
        (1, 2, at(300.5), "0-1"),  # late
        (1, 3, at(900), "0-2"), (1, 4, at(5.25), "0-2"),  # answered twice, first in time
        (1, 5, at(-2), "0-5"),  # stamped before its request
        (1, 6, at(1), "0-4"), (1, 7, at(1), "7-7"), (1, 8, at(1), None),  # name no valid request
    ]
    got = match_requests(
        spark.createDataFrame(requests, f"{coords}, user_id string"), spark.createDataFrame(responses, f"{coords}, request_id string"), 300
    )
    assert sorted(tuple(r) for r in got.collect()) == [
        ("0-0", "a", 1, 300.0, "in_time"), ("0-1", "b", 1, 300.5, "late"), ("0-2", "c", 2, 5.25, "in_time"),
        ("0-3", "d", 0, None, "unanswered"), ("0-5", "e", 1, -2.0, "in_time"),
    ]
