"""Streaming jobs over the captured request and response topics and the review feed.

Each job reads its table as a stream (a folder channel), runs it until all
available input is processed, and returns the final result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..config import ensure_checkpointing, new_location, path_exists
from ..functions.messages import decode_request, decode_requests, decode_responses, encode_request
from ..operators.recommend import Recommender
from ..operators.responses import match_requests
from ..streaming import jobs
from ..streaming.channels import Channel, publish, replay, subscribe

COORDS = ("topic_partition", "msg_offset", "ts")


def log_channel(tables_dir: str, name: str) -> Channel:
    return Channel(tables.stream_path(tables_dir, name))


def read_request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request topic read from its start, each message decoded to a reviewer id."""
    out, ckpt = new_location(spark, "requests"), new_location(spark, "requests-checkpoint")
    stream = subscribe(spark, log_channel(tables_dir, "request_log"), starting="earliest")
    decoded = decode_requests(stream.select(*COORDS, "value")).drop("value")
    jobs.run_to_end(decoded.writeStream.format("parquet").option("checkpointLocation", ckpt).trigger(availableNow=True).start(out))
    return spark.read.parquet(out)


def read_response_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The response topic replayed from its earliest message, each response decoded."""
    out, ckpt = new_location(spark, "responses"), new_location(spark, "responses-checkpoint")
    stream = subscribe(spark, log_channel(tables_dir, "response_log"), starting="earliest")
    decoded = jobs.decoded_responses_stream(stream)
    jobs.run_to_end(decoded.writeStream.format("parquet").option("checkpointLocation", ckpt).trigger(availableNow=True).start(out))
    return spark.read.parquet(out)


def publish_requests(spark: SparkSession, tables_dir: str, channel: Channel | None = None) -> DataFrame:
    """One request message per distinct reviewer of the feature store, appended to the channel."""
    channel = channel or Channel(new_location(spark, "request-channel"))
    features = tables.read(spark, tables_dir, "features")
    ids = features.select(F.col("reviewerID").alias("user_id")).distinct()
    publish(ids.select(encode_request(F.col("user_id")).alias("value")), channel)
    sent = replay(spark, channel)
    return sent.select(decode_request(F.col("value")).alias("user_id"), "value")


def serve_channel(
    spark: SparkSession, tables_dir: str, requests: Channel, location: str, responses: Channel | None = None,
    available_now: bool | str = True,
) -> DataFrame:
    """Answer the requests that have arrived since the last run with this ``location``, which keeps progress and answers.

    Given a channel for ``responses``, each answer is published there too.  A
    run that was stopped anywhere is taken up by the next one, and every request
    is answered once.  With ``available_now=False`` it serves until it is stopped.
    The model and lookup tables are prepared once and released at the end.
    """
    recommender = Recommender(
        tables.read(spark, tables_dir, "features"),
        tables.read(spark, tables_dir, "user_factors"),
        tables.read(spark, tables_dir, "item_factors"),
        persist=True,
    )
    stream = jobs.decoded_requests(subscribe(spark, requests, starting="earliest"))
    try:
        jobs.run_to_end(jobs.serve(stream, recommender, f"{location}/answers", f"{location}/progress", responses, available_now))
    finally:
        recommender.release()
    return spark.read.parquet(f"{location}/answers")


def serve_requests_to(spark: SparkSession, tables_dir: str, channel: Channel | None = None) -> DataFrame:
    """Serve the request topic once through; answers (and, given a channel, published responses)."""
    return serve_channel(spark, tables_dir, log_channel(tables_dir, "request_log"), new_location(spark, "serving"), channel)


def published_answers(spark: SparkSession, channel: Channel) -> DataFrame:
    """The answers in a response channel, one row per message."""
    return decode_responses(replay(spark, channel)).select("request_id", "user_id", "status", "scores", "asin_list")


def answer_missed_requests(spark: SparkSession, tables_dir: str, channel: Channel | None = None) -> DataFrame:
    """Answer the requests that no response names, and append the answers to the response channel.

    Responses are looked for in the response topic and, if ``channel`` is given,
    there as well; running the job again therefore answers nothing twice.
    """
    responses = decode_responses(tables.read(spark, tables_dir, "response_log").select(*COORDS, "value"))
    if channel is None:
        channel = Channel(new_location(spark, "response-channel"))
    elif channel.is_kafka or path_exists(spark, channel.path):
        published = decode_responses(replay(spark, channel).select(*COORDS, "value"))
        # Both count messages from 0; another partition keeps them apart.
        responses = responses.unionByName(published.withColumn("topic_partition", -1 - F.col("topic_partition")))
    requests = decode_requests(tables.read(spark, tables_dir, "request_log").select(*COORDS, "value"))
    missed = match_requests(requests, responses, patience=0).filter("responses = 0").select("request_id", "user_id")
    features, user_factors, item_factors = (tables.read(spark, tables_dir, name) for name in ("features", "user_factors", "item_factors"))
    ensure_checkpointing(spark)
    answers = jobs.answer(missed, Recommender(features, user_factors, item_factors)).checkpoint(eager=True)
    publish(answers.select(jobs.response_value().alias("value")), channel)
    return answers


def serve_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid request answered once with the reviewer's status and top three products."""
    return serve_requests_to(spark, tables_dir).select("request_id", "user_id", "status", "scores", "asin_list")


def publish_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serve the request topic and publish one JSON response per answered request."""
    channel = Channel(new_location(spark, "response-channel"))
    serve_requests_to(spark, tables_dir, channel)
    return decode_responses(replay(spark, channel)).select("request_id", "value")


def ingest_review_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed review lines parsed and appended to a new review store exactly once."""
    store, ckpt = new_location(spark, "review_store"), new_location(spark, "ingest-checkpoint")
    lines = jobs.read_lines_stream(spark, tables.stream_path(tables_dir, "review_lines"))
    jobs.run_to_end(jobs.ingest_stream(lines, store, ckpt))
    return spark.read.parquet(store)
