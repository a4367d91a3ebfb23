"""Hot-key joins equal plain joins; distributed numbering equals a sort."""

import contextlib
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from support import data_dir
from reviewrec.operators import joins
from reviewrec.operators.ranking import index_in_order


def _bag(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_equals_plain_join(spark, how):
    d = data_dir("odd")
    feats = spark.read.parquet(f"{d}/features.parquet")
    items = spark.read.parquet(f"{d}/item_factors.parquet").withColumnRenamed("id", "asin_index")
    hot = joins.hot_keys(feats, "asin_index", min_rows=20, max_keys=5)
    assert 0 < hot.count() <= 5
    got = joins.split_join(feats, items, "asin_index", how, hot)
    want = feats.join(items, "asin_index", how)
    assert _bag(got.select(*want.columns)) == _bag(want)


def test_hot_keys_are_the_largest(spark):
    df = spark.createDataFrame([("a",)] * 50 + [("b",)] * 30 + [("c",)] * 20 + [(None,)] * 99, "k string")
    assert [r[0] for r in joins.hot_keys(df, "k", min_rows=25, max_keys=10).collect()] == ["a", "b"]
    assert [r[0] for r in joins.hot_keys(df, "k", min_rows=1, max_keys=1).collect()] == ["a"]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet="aAbB zé漢​0", min_size=0, max_size=4), min_size=1, max_size=60))
def test_index_in_order_equals_sorted_numbering(spark, ids):
    # Made-up ids for the test, mixing case, spaces, accents and zero-width characters.
    df = spark.createDataFrame([(x,) for x in ids], "id string")
    counts = df.groupBy("id").agg(F.count("*").alias("n"))
    got = {r["id"]: r["idx"] for r in index_in_order(counts, [F.col("n").desc(), F.col("id").asc()], "idx", 3).collect()}
    freq = {}
    for x in ids:
        freq[x] = freq.get(x, 0) + 1
    order = sorted(freq, key=lambda x: (-freq[x], x.encode("utf-8")))
    assert got == {x: i for i, x in enumerate(order)}


def test_split_join_on_a_key_holding_a_third_of_rows(spark):
    # Made-up skewed rows for the test: key 0 holds a third of all rows.
    rows = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 997 + 1).alias("k"), F.col("id").alias("v")
    )
    table = spark.range(0, 998).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    hot = joins.hot_keys(rows, "k", min_rows=5000, max_keys=10)
    assert [r[0] for r in hot.collect()] == [0]
    got = joins.split_join(rows, table, "k", "inner", hot)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        got.explain()
    assert "BroadcastHashJoin" in buf.getvalue()
    assert _bag(got.select("k", "v", "w")) == _bag(rows.join(table, "k").select("k", "v", "w"))
