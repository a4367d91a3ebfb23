"""Message jobs checked against a plain-Python reading of the response and request logs."""

import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from support import data_dir
from reviewrec.plans import serving


def _decode(value):
    try:
        obj = json.loads(value) if value is not None else None
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None

    def s(k):
        v = obj.get(k)
        return v if isinstance(v, str) else None

    def arr(k, keep):
        v = obj.get(k)
        if not isinstance(v, list):
            return None
        return [x if keep(x) else None for x in v]

    num = lambda x: isinstance(x, (int, float)) and not isinstance(x, bool)
    scores = arr("scores", num)
    return {
        "request_id": s("request_id"),
        "user_id": s("user_id"),
        "status": s("status"),
        "scores": None if scores is None else [None if x is None else float(x) for x in scores],
        "asin_list": arr("asin_list", lambda x: isinstance(x, str)),
    }


def _log(spark, scale, name):
    return spark.read.parquet(f"{data_dir(scale)}/{name}.parquet").collect()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_responses(spark, scale):
    got = sorted(
        repr((r["topic_partition"], r["msg_offset"], r["request_id"], r["user_id"], r["status"], r["scores"], r["asin_list"]))
        for r in serving.decode_responses(spark, data_dir(scale)).collect()
    )
    want = []
    for r in _log(spark, scale, "response_log"):
        d = _decode(r["value"]) or dict.fromkeys(("request_id", "user_id", "status", "scores", "asin_list"))
        want.append(repr((r["topic_partition"], r["msg_offset"], d["request_id"], d["user_id"], d["status"], d["scores"], d["asin_list"])))
    assert got == sorted(want)


def _first_usable(rows):
    best = {}
    for r in rows:
        d = _decode(r["value"])
        if not d or d["user_id"] is None or not d["scores"] or not d["asin_list"]:
            continue
        key = (r["ts"], r["topic_partition"], r["msg_offset"])
        if d["user_id"] not in best or key < best[d["user_id"]][0]:
            best[d["user_id"]] = (key, d)
    return best


def _pct(score):
    if score is None or math.isnan(score):
        return None
    return min(abs(round(score * 10, 1)), 100.0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_first_usable_and_show(spark, scale):
    rows = _log(spark, scale, "response_log")
    best = _first_usable(rows)
    got = {r["user_id"]: (r["topic_partition"], r["msg_offset"]) for r in serving.first_usable_response(spark, data_dir(scale)).collect()}
    assert got == {u: (k[1], k[2]) for u, (k, _) in best.items()}
    shown = sorted(
        (r["user_id"], r["slot"], r["item_id"], r["score"], r["match_pct"])
        for r in serving.show_recommendations(spark, data_dir(scale)).collect()
    )
    want = []
    for u, (_, d) in best.items():
        for i in range(min(3, len(d["scores"]), len(d["asin_list"]))):
            want.append((u, i + 1, d["asin_list"][i], d["scores"][i], _pct(d["scores"][i])))
    assert [repr(x) for x in shown] == sorted(repr(x) for x in want)


@pytest.mark.parametrize("reverse", [False, True])
def test_response_slots(spark, reverse):
    scale = "odd"
    job = serving.response_slots_reversed if reverse else serving.response_slots
    got = sorted(repr((r["topic_partition"], r["msg_offset"], r["slot"], r["item_id"], r["score"])) for r in job(spark, data_dir(scale)).collect())
    want = []
    for r in _log(spark, scale, "response_log"):
        d = _decode(r["value"])
        if not d or d["scores"] is None or d["asin_list"] is None:
            continue
        n = min(len(d["scores"]), len(d["asin_list"]))
        for slot in range(1, min(3, n) + 1):
            pos = n - slot if reverse else slot - 1
            want.append(repr((r["topic_partition"], r["msg_offset"], slot, d["asin_list"][pos], d["scores"][pos])))
    assert got == sorted(want)


def test_encode_responses_round_trip(spark):
    d = data_dir("sf0.01")
    recs = serving.recommend_users(spark, d).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append(r)
    for r in serving.encode_responses(spark, d).collect():
        v = json.loads(r["value"])
        rows = sorted((x for x in by_user[r["user_id"]] if x["rank"] is not None), key=lambda x: x["rank"])
        assert v["user_id"] == r["user_id"] and v["status"] == by_user[r["user_id"]][0]["status"]
        assert v["asin_list"] == [x["item_id"] for x in rows]
        assert all(abs(a - b) < 1e-5 for a, b in zip(v["scores"], [x["score"] for x in rows]))


def test_encode_requests_round_trip(spark):
    d = data_dir("odd")
    for r in serving.encode_requests(spark, d).collect():
        assert json.loads(r["value"]) == r["user_id"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(st.characters(blacklist_categories=("Cs",)), min_size=0, max_size=12), min_size=1, max_size=40))
def test_request_codec_round_trips_any_text(spark, ids):
    # Made-up ids for the test: arbitrary Unicode, quotes, backslashes and control characters.
    from pyspark.sql import functions as F

    from reviewrec.functions.messages import decode_request, encode_request

    df = spark.createDataFrame([(i,) for i in ids], "u string")
    rows = df.select("u", encode_request(F.col("u")).alias("v")).select("u", "v", decode_request(F.col("v")).alias("b")).collect()
    for r in rows:
        assert r["b"] == r["u"]
        assert json.loads(r["v"]) == r["u"]
