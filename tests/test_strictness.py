"""Input that only looks valid, and output places that are taken."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reviewrec.functions.messages import decode_request, decode_response
from reviewrec.operators.columns import rename_style_fields
from reviewrec.sources.reviews import parse_reviews
from reviewrec.streaming.channels import Channel, publish, replay

# Invented lines: one whole object each, or one with something after it.
GOOD_LINES = ['{"asin":"A"}', ' {"asin":"A","overall":5.0} \r', '{"asin":"A","style":{"Size:":" L"}}']
BAD_LINES = [
    '{"asin":"A"} {"asin":"B"}', '{"asin":"A"}}', '{"asin":"A"} x', '{"asin":"A"}, {"asin":"B"}', '{"asin":"A"}, 1',
    '{"asin":"A"}],"z":[{}', '{"asin":"A"', "[]", "1", "null", "", '"A"',
]


def test_only_whole_objects_are_reviews(spark):
    lines = spark.createDataFrame([(x,) for x in GOOD_LINES + BAD_LINES], "value string")
    got = parse_reviews(lines, keep=("value",)).collect()
    assert sorted(r["value"] for r in got) == sorted(GOOD_LINES)
    assert {r["asin"] for r in got} == {"A"}


def test_quoted_vote_must_end_with_its_digits(spark):
    lines = spark.createDataFrame([('{"vote":"12\\n"}',), ('{"vote":"1,234"}',)], "value string")
    assert [r["vote"] for r in parse_reviews(lines, lenient_vote=True).collect()] == [None, 1234]


def test_messages_hold_one_value(spark):
    # Invented messages.
    requests = {'"U1"': "U1", ' "U1" ': "U1", '"U1" x': None, '"U1""U2"': None, '"U1"}': None, '"U1","U2"': None, "1": None, "null": None}
    df = spark.createDataFrame([(k,) for k in requests], "value string")
    assert {r[0]: r[1] for r in df.select("value", decode_request(F.col("value"))).collect()} == requests
    responses = {'{"user_id":"U"}': "U", '{"user_id":"U"} {}': None, '{"user_id":"U"}}': None}
    df = spark.createDataFrame([(k,) for k in responses], "value string")
    got = df.select("value", decode_response(F.col("value")).alias("r")).select("value", "r.user_id").collect()
    assert {r[0]: r[1] for r in got} == responses


def test_style_renames_never_merge(spark):
    df = spark.sql("SELECT map('style name', 'a', 'style_name', 'b') AS style")
    policy = "spark.sql.mapKeyDedupPolicy"
    spark.conf.set(policy, "LAST_WIN")
    try:
        with pytest.raises(PySparkException):
            rename_style_fields(df).collect()
    finally:
        spark.conf.unset(policy)
    with pytest.raises(ValueError):
        rename_style_fields(df.withColumn("_style", F.lit(1)))


def test_replayed_publish_delivers_once(spark, tmp_path):
    channel = Channel(str(tmp_path / "topic"))
    values = spark.createDataFrame([("a",), ("b",)], "value string")
    for _ in range(2):
        publish(values, channel, name="batch-0")
    publish(values, channel, name="batch-1")
    assert replay(spark, channel).select("msg_offset").distinct().count() == 4


def test_model_is_not_saved_beside_other_files(spark, tmp_path):
    from reviewrec.sources.models import save_factors_bundle

    (tmp_path / "notes.txt").write_text("taken")
    factors = spark.createDataFrame([(1, [1.0] * 5)], "id int, features array<float>")
    with pytest.raises(FileExistsError):
        save_factors_bundle(spark, factors, factors, factors, factors, str(tmp_path))
