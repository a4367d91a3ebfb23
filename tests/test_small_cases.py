"""Hand-built small tables with known answers."""

import pytest
from pyspark.sql import functions as F

from reviewrec.functions.messages import decode_request, encode_request
from reviewrec.operators import dictionary, lookup, responses
from reviewrec.operators.recommend import recommend


def test_dictionary_order(spark):
    df = spark.createDataFrame([(x,) for x in "b b a a Z Z c c c d".split()], "id string")
    got = {r["id"]: r["idx"] for r in dictionary.fit_dictionary(df, "id", "id", "idx").collect()}
    assert got == {"c": 0, "Z": 1, "a": 2, "b": 3, "d": 4}


def test_dictionary_numbering_over_many_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 997).cast("string").alias("id"))
    d = dictionary.fit_dictionary(df, "id", "id", "idx")
    rows = d.collect()
    assert sorted(r["idx"] for r in rows) == list(range(997))
    ordered = sorted(rows, key=lambda r: (-r["rows"], r["id"].encode()))
    assert [r["idx"] for r in ordered] == list(range(997))


def test_encode_fails_on_unknown_id(spark):
    d = spark.createDataFrame([("a", 1, 0)], "item_id string, rows long, item_idx int")
    df = spark.createDataFrame([("a",), ("zz",)], "asin string")
    with pytest.raises(Exception):
        dictionary.encode(df, "asin", d, "item_id", "item_idx", "asin_index").collect()
    kept = dictionary.encode(df, "asin", d, "item_id", "item_idx", "asin_index", on_unknown="keep").collect()
    assert sorted((r["asin"], r["asin_index"]) for r in kept) == [("a", 0), ("zz", None)]


def test_features_for_items_and_decode(spark):
    # Three recommended items with 3, 1 and 2 feature rows.
    feats = spark.createDataFrame(
        [("P1", "U", 5, 1, 0)] * 3 + [("P2", "U", 4, 2, 0)] + [("P3", "U", 3, 3, 0)] * 2 + [("P9", "U", 1, 9, 0)],
        "asin string, reviewerID string, overall int, asin_index long, reviewerID_index long",
    )
    items = spark.createDataFrame([(1,), (2,), (3,)], "asin_index long")
    assert lookup.features_for_items(feats, items).count() == 6
    assert lookup.decode_items(items.withColumnRenamed("asin_index", "item_idx"), feats).count() == 3


def test_slots_forward_and_reverse(spark):
    df = spark.createDataFrame([(["a", "b", "c"], [4.5, 4.0, 3.5])], "asin_list array<string>, scores array<double>")
    fwd = [(r["slot"], r["item_id"], r["score"]) for r in responses.slots(df).orderBy("slot").collect()]
    rev = [(r["slot"], r["item_id"], r["score"]) for r in responses.slots(df, reverse=True).orderBy("slot").collect()]
    assert fwd == [(1, "a", 4.5), (2, "b", 4.0), (3, "c", 3.5)]
    assert rev == [(1, "c", 3.5), (2, "b", 4.0), (3, "a", 4.5)]
    short = spark.createDataFrame([(["a", "b", "c", "d"], [1.0, 2.0])], "asin_list array<string>, scores array<double>")
    assert responses.slots(short).count() == 2


def test_first_usable_skips_empty(spark):
    import datetime as dt

    t = dt.datetime(2026, 11, 1)
    df = spark.createDataFrame(
        [
            ("U1", 0, 1, t, [], []),
            ("U1", 0, 2, t + dt.timedelta(seconds=1), [3.0], ["x"]),
            ("U1", 0, 3, t + dt.timedelta(seconds=2), [4.0], ["y"]),
        ],
        "user_id string, topic_partition int, msg_offset long, ts timestamp, scores array<double>, asin_list array<string>",
    )
    got = responses.first_usable(df).collect()
    assert len(got) == 1 and got[0]["msg_offset"] == 2


def test_request_codec(spark):
    df = spark.createDataFrame([('"U1"',), ("U1",), ("12",), ("null",), (None,)], "value string")
    got = [r[0] for r in df.select(decode_request(F.col("value"))).collect()]
    assert got == ["U1", None, None, None, None]
    # Made-up ids for the test, with characters that need escaping.
    ids = spark.createDataFrame([("a\"b\\c\n",), (" U2 ",)], "u string")
    back = ids.select("u", decode_request(encode_request(F.col("u"))).alias("b")).collect()
    assert all(r["u"] == r["b"] for r in back)


def test_recommend_statuses(spark):
    feats = spark.createDataFrame(
        [("P0", "T", 5, 0, 0), ("P1", "T", 4, 1, 0), ("P2", "C", 3, 2, 1), ("P3", "T", 2, 3, 0)],
        "asin string, reviewerID string, overall int, asin_index long, reviewerID_index long",
    )
    uf = spark.createDataFrame([(0, [1.0, 0.0, 0.0, 0.0, 0.0])], "id long, features array<float>")
    itf = spark.createDataFrame(
        [(i, [float(i), 0.0, 0.0, 0.0, 0.0]) for i in range(4)], "id long, features array<float>"
    )
    users = spark.createDataFrame([("T",), ("C",), ("X",)], "user_id string")
    rows = recommend(users, feats, uf, itf, k=3).collect()
    ok = sorted((r["rank"], r["item_id"]) for r in rows if r["status"] == "ok")
    assert ok == [(1, "P3"), (2, "P2"), (3, "P1")]
    assert {r["user_id"]: r["status"] for r in rows if r["status"] != "ok"} == {"C": "cold_user", "X": "unknown_user"}


def test_rename_style_fields_and_collisions(spark):
    from reviewrec.operators.columns import rename_style_fields

    df = spark.createDataFrame(
        [({"style name": " Oak", "Size:": " L"},), (None,), ({"Style Name": "x"},)], "style map<string,string>"
    )
    rows = rename_style_fields(df).collect()
    assert rows[0]["_style"] == {"style_name": " Oak", "Size:": " L"}
    assert rows[1]["_style"] is None
    assert rows[2]["_style"] == {"Style Name": "x"}
    both = spark.createDataFrame([({"style name": "a", "style_name": "b"},)], "style map<string,string>")
    with pytest.raises(Exception):
        rename_style_fields(both).collect()
    with pytest.raises(ValueError):
        rename_style_fields(df.withColumn("_style", F.lit(1)))


def test_cast_features_never_fails(spark):
    from reviewrec.operators.columns import cast_features

    df = spark.createDataFrame([(4.9,), (5.0,), (float("nan"),), (0.0,), (-4.9,), (3e10,), (None,)], "overall double")
    assert [r[0] for r in cast_features(df).collect()] == [4, 5, None, 0, -4, None, None]


def test_match_percent_examples(spark):
    from reviewrec.functions.scores import match_percent

    vals = [4.5, 5.0, 0.125, 0.375, -2.5, 12.0, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "s double")
    got = [r[0] for r in df.select(match_percent(F.col("s"))).collect()]
    assert got == [45.0, 50.0, 1.2, 3.8, 25.0, 100.0, None, None]
