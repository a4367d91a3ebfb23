"""Streams end equal to the batch jobs, and restarts neither lose nor repeat rows."""

import json
import os

import pytest

from pyspark.sql import functions as F

from support import data_dir
from reviewrec.config import new_location
from reviewrec.plans import reviews, serving, streams
from reviewrec.streaming import jobs
from reviewrec.streaming.channels import subscribe


def _bag(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_request_stream_equals_batch(spark):
    d = data_dir("odd")
    assert _bag(streams.read_request_stream(spark, d)) == _bag(serving.decode_requests(spark, d))


def test_response_stream_equals_batch(spark):
    d = data_dir("odd")
    assert _bag(streams.read_response_stream(spark, d)) == _bag(serving.decode_responses(spark, d))


def test_serve_answers_each_valid_request_once(spark):
    d = data_dir("odd")
    answers = streams.serve_requests(spark, d)
    ids = [r["request_id"] for r in answers.select("request_id").collect()]
    assert len(ids) == len(set(ids))
    valid = (
        serving.decode_requests(spark, d)
        .filter(F.col("user_id").isNotNull())
        .select(F.concat_ws("-", "topic_partition", "msg_offset").alias("request_id"))
        .distinct()
    )
    assert set(ids) == {r[0] for r in valid.collect()}
    for r in answers.collect():
        assert (r["status"] == "ok") == (len(r["asin_list"]) > 0)
        assert len(r["scores"]) == len(r["asin_list"])


def test_first_usable_stream_equals_batch(spark):
    d = data_dir("odd")
    out, ckpt = new_location(spark, "test-first"), new_location(spark, "test-first-ckpt")
    stream = jobs.decoded_responses_stream(subscribe(spark, streams.log_channel(d, "response_log"), starting="earliest"))
    jobs.run_to_end(jobs.first_usable_stream(stream, out, ckpt))
    got = jobs.read_first_usable(spark, out).select("user_id", "topic_partition", "msg_offset", "ts", "scores", "asin_list")
    assert _bag(got) == _bag(serving.first_usable_response(spark, d))


def _land(spark, lines, folder, name):
    lines.write.mode("overwrite").parquet(os.path.join(folder, name))


def test_ingest_stream_restart_adds_nothing(spark):
    d = data_dir("odd")
    landing = new_location(spark, "test-landing")
    store, ckpt = new_location(spark, "test-store"), new_location(spark, "test-ckpt")
    lines = spark.read.parquet(f"{d}/review_lines.parquet")
    first, second = lines.filter("line_no % 2 = 0"), lines.filter("line_no % 2 = 1")
    _land(spark, first, landing, "part=1")
    stream = jobs.read_lines_stream(spark, landing + "/*")
    jobs.run_to_end(jobs.ingest_stream(stream, store, ckpt))
    n1 = spark.read.parquet(store).count()
    # Restart with nothing new: no rows added.
    jobs.run_to_end(jobs.ingest_stream(jobs.read_lines_stream(spark, landing + "/*"), store, ckpt))
    assert spark.read.parquet(store).count() == n1
    # New lines land, including a second copy of lines already ingested.
    _land(spark, second.unionByName(first.limit(20)), landing, "part=2")
    jobs.run_to_end(jobs.ingest_stream(jobs.read_lines_stream(spark, landing + "/*"), store, ckpt))
    final = spark.read.parquet(store)
    expected = reviews.parse_reviews(spark, d).dropDuplicates(["file_name", "line_no"])
    assert final.count() == expected.count()
    assert final.select("file_name", "line_no").distinct().count() == final.count()


def test_folder_channel_republish_replaces(spark):
    from reviewrec.streaming.channels import Channel, publish, replay

    channel = Channel(new_location(spark, "test-channel"))
    # Made-up message values for the test.
    msgs = spark.createDataFrame([('"U1"',), ('"U2"',)], "value string")
    publish(msgs, channel, name="batch-0")
    publish(msgs, channel, name="batch-0")
    publish(msgs, channel)
    got = replay(spark, channel).collect()
    assert len(got) == 4
    assert len({(r["topic_partition"], r["msg_offset"]) for r in got}) == 4


def test_publish_responses_once_per_request(spark):
    d = data_dir("odd")
    sent = streams.publish_responses(spark, d)
    ids = [r["request_id"] for r in sent.collect()]
    assert len(ids) == len(set(ids)) > 0


def test_folder_channel_streams_new_publishes_once(spark):
    from reviewrec.streaming.channels import Channel, publish

    channel = Channel(new_location(spark, "test-channel"))
    # Made-up message values for the test.
    msgs = spark.createDataFrame([('"U1"',), ('"U2"',)], "value string")
    publish(msgs, channel)
    out, ckpt = new_location(spark, "test-out"), new_location(spark, "test-ckpt")

    def run():
        stream = subscribe(spark, channel, starting="earliest")
        jobs.run_to_end(stream.writeStream.format("parquet").option("checkpointLocation", ckpt).trigger(availableNow=True).start(out))
        return spark.read.parquet(out).count()

    assert run() == 2
    publish(msgs, channel, name="later")
    assert run() == 4
    assert run() == 4


def test_serve_restart_answers_each_request_once(spark):
    from reviewrec import tables
    from reviewrec.operators.recommend import Recommender
    from reviewrec.streaming.channels import Channel

    d = data_dir("odd")
    log = spark.read.parquet(f"{d}/request_log.parquet")
    landing = new_location(spark, "test-requests")
    out, ckpt = new_location(spark, "test-answers"), new_location(spark, "test-serve-ckpt")
    recommender = Recommender(
        tables.read(spark, d, "features"), tables.read(spark, d, "user_factors"), tables.read(spark, d, "item_factors")
    )

    def run():
        stream = jobs.decoded_requests(subscribe(spark, Channel(landing), starting="earliest"))
        jobs.run_to_end(jobs.serve(stream, recommender, out, ckpt))

    log.filter("msg_offset % 2 = 0").write.parquet(f"{landing}/first")
    run()
    # The rest lands, with copies of requests already answered.
    log.filter("msg_offset % 2 = 1").unionByName(log.filter("msg_offset % 2 = 0").limit(30)).write.parquet(f"{landing}/second")
    run()
    run()
    ids = [r["request_id"] for r in spark.read.parquet(out).select("request_id").collect()]
    valid = serving.decode_requests(spark, d).filter(F.col("user_id").isNotNull()).select(
        F.concat_ws("-", "topic_partition", "msg_offset").alias("request_id")
    ).distinct()
    assert len(ids) == len(set(ids))
    assert set(ids) == {r[0] for r in valid.collect()}


def test_folder_channel_numbers_on_without_reading_old_messages(spark, monkeypatch):
    from reviewrec.streaming import channels

    channel = channels.Channel(new_location(spark, "test-channel"))
    # Made-up message values for the test.
    msgs = spark.createDataFrame([(f'"U{i}"',) for i in range(5)], "value string")
    channels.publish(msgs, channel, name="one")
    # Put there by hand: no note says which offset follows.
    by_hand = spark.createDataFrame([(0, 10**12, None, '"V"')], "topic_partition int, msg_offset bigint, ts timestamp, value string")
    by_hand.write.parquet(f"{channel.path}/two")
    channels.publish(msgs, channel, name="three")
    noted, read = channels._note_next, []
    monkeypatch.setattr(channels, "_note_next", lambda spark, channel, names, base: read.extend(names) or noted(spark, channel, names, base))
    channels.publish(msgs, channel, name="four")
    assert read == ["four"]
    got = channels.replay(spark, channel).collect()
    assert len(got) == 16 and len({r["msg_offset"] for r in got}) == 16
    assert sum(r["msg_offset"] > 10**12 for r in got) == 10


def test_folder_channel_refuses_to_start_at_the_latest_message(spark):
    from reviewrec.streaming.channels import Channel

    with pytest.raises(ValueError, match="latest"):
        subscribe(spark, Channel("/nowhere"), starting="latest")


def test_missed_requests_are_answered_once(spark):
    from reviewrec.streaming.channels import Channel

    d, channel = data_dir("odd"), Channel(new_location(spark, "test-responses"))
    missed = {r["request_id"]: r["user_id"] for r in serving.audit_responses(spark, d).filter("outcome = 'unanswered'").collect()}
    answered = {r["request_id"]: r for r in streams.answer_missed_requests(spark, d, channel).collect()}
    served = {r["request_id"]: r for r in streams.serve_requests(spark, d).collect()}
    assert missed and {i: r["user_id"] for i, r in answered.items()} == missed
    assert all(answered[i] == served[i] for i in answered)
    assert streams.published_answers(spark, channel).count() == len(missed)
    assert streams.answer_missed_requests(spark, d, channel).collect() == []


# Made-up requests: served, unknown and untrained reviewers, a request delivered twice, and values that are no JSON string.
REQUESTS = [(0, 0, '"U0"'), (0, 0, '"U0"'), (0, 1, ' "U0" '), (0, 2, '"nobody"'), (0, 3, '"U1"'), (0, 4, None), (0, 5, ""), (0, 6, "U0"), (1, 0, '"U2"'), (1, 1, '""')]
ANSWERS = {
    "0-0": ("U0", "ok", [3.0, 2.0], ["P1", "P0"]),
    "0-1": ("U0", "ok", [3.0, 2.0], ["P1", "P0"]),
    "0-2": ("nobody", "unknown_user", [], []),
    "0-3": ("U1", "cold_user", [], []),
    "1-0": ("U2", "ok", [4.0, 1.0], ["P0", "P1"]),
    "1-1": ("", "unknown_user", [], []),
}


def _small_tables(spark):
    features = spark.createDataFrame(
        [("P0", "U0", 5, 0, 0), ("P1", "U1", 4, 1, 1), ("P1", "U2", 4, 1, 2), ("P1", "U2", 4, 1, 2)],
        "asin string, reviewerID string, overall int, asin_index bigint, reviewerID_index bigint",
    )
    factors = "id bigint, features array<float>"
    users = spark.createDataFrame([(0, [1.0, 1.0]), (2, [2.0, 0.0])], factors)
    # No product has the last index, so it can't be recommended.
    items = spark.createDataFrame([(0, [2.0, 0.0]), (1, [0.5, 2.5]), (2, [9.0, 9.0])], factors)
    requests = spark.createDataFrame(REQUESTS, "topic_partition int, msg_offset bigint, value string").withColumn("ts", F.current_timestamp())
    return {"features": features, "user_factors": users, "item_factors": items, "request_log": requests}


def _small_recommender(spark):
    from reviewrec.operators.recommend import Recommender

    tables = _small_tables(spark)
    return Recommender(tables["features"], tables["user_factors"], tables["item_factors"])


def _by_request(answers):
    rows = answers.select("request_id", "user_id", "status", "scores", "asin_list").collect()
    found = {row[0]: tuple(row)[1:] for row in rows}
    assert len(found) == len(rows)
    return found


def test_serving_drops_copies_of_requests_once_per_batch(spark):
    from reviewrec.streaming.channels import Channel

    landing, out, progress = (new_location(spark, name) for name in ("test-requests", "test-answers", "test-progress"))
    _small_tables(spark)["request_log"].write.parquet(f"{landing}/first")
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(user_id):
        read.add(1)
        return user_id

    requests = jobs.decoded_requests(subscribe(spark, Channel(landing), starting="earliest"))
    requests = requests.withColumn("user_id", counted("user_id"))
    jobs.run_to_end(jobs.serve(requests, _small_recommender(spark), out, progress))
    assert _by_request(spark.read.parquet(out)) == ANSWERS
    assert read.value == len({request[:2] for request in REQUESTS})


def test_published_responses_are_not_parsed_again_for_each_use(spark):
    folder = new_location(spark, "test-tables")
    for name, table in _small_tables(spark).items():
        table.write.parquet(f"{folder}/{name}.parquet")
    sent = streams.publish_responses(spark, folder)
    names = ("user_id", "status", "scores", "asin_list")
    messages = {row["request_id"]: json.loads(row["value"]) for row in sent.collect()}
    assert {i: tuple(message[name] for name in names) for i, message in messages.items()} == ANSWERS
    assert all(message["request_id"] == i for i, message in messages.items())
    # Once for the check that it is one JSON value, and once for that value.
    assert sent._jdf.queryExecution().optimizedPlan().toString().count("parseJson") <= 2


def test_answers_work_out_reviewers_and_lists_once(spark):
    def plan(df):
        return df._jdf.queryExecution().optimizedPlan().toString()

    recommender = _small_recommender(spark)
    requests = jobs.decoded_requests(_small_tables(spark)["request_log"])
    answers = jobs.answer(requests, recommender)
    assert _by_request(answers) == ANSWERS
    assert "collect_list" not in plan(answers)
    # A reviewer who asks twice and a null id: one status each, none for the null.
    asked = spark.createDataFrame([("U0",), ("U0",), ("U1",), ("nobody",), (None,)], "user_id string")
    found = recommender.recommend(asked)
    assert sorted(tuple(row) for row in found.select("user_id", "status").distinct().collect()) == [("U0", "ok"), ("U1", "cold_user"), ("nobody", "unknown_user")]
    assert "_trained" not in plan(found)
    assert _by_request(jobs.answer(requests.limit(0), recommender)) == {}
