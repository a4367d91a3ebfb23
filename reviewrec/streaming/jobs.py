"""Structured Streaming jobs: ingest landed review files, decode and serve requests.

All jobs keep a checkpoint, so a stopped stream resumes where it left off:
nothing is lost and nothing is repeated.

* ``ingest_stream`` appends each newly landed review line to the review
  store once.  Lines are identified by (file name, line number); a line
  delivered twice is dropped by a streaming de-duplication, and the file
  sink's commit log makes the append exactly-once across restarts.
* ``serve`` answers each request with the reviewer's top products.  The
  model, the reviewer table and the product names are prepared once.  Each
  micro-batch recommends for its distinct reviewers and joins the answers
  back to the requests; its output goes to a folder named after the batch
  id, replaced if the batch is replayed, so every request is answered once.
  On Kafka the delivery is at-least-once and consumers de-duplicate on
  ``request_id``.
* ``first_usable_stream`` keeps, per user, the earliest usable response as
  streaming aggregation state (one row per user).

De-duplication state grows with the number of distinct messages; on a
cluster, run these with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.messages import decode_requests, decode_responses, encode_response
from ..operators import responses
from ..operators.joins import hot_keys, split_join
from ..operators.recommend import Recommender, as_lists
from ..schema import REVIEW_LINE_SCHEMA
from ..sources.reviews import parse_reviews
from .channels import Channel, publish

LINE_KEYS = ("file_name", "line_no")


def _triggered(writer, available_now: bool | str):
    """``True``: process what is available, then stop; ``False``: run continuously,
    one micro-batch after another; a string such as ``'10 seconds'``: run
    continuously at that interval."""
    if available_now is True:
        return writer.trigger(availableNow=True)
    if isinstance(available_now, str):
        return writer.trigger(processingTime=available_now)
    return writer


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_lines_stream(spark: SparkSession, path: str, fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    """Landed review lines (file_name, line_no, value) as a stream."""
    reader = spark.readStream.format(fmt).schema(REVIEW_LINE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(path)


def ingest_stream(lines: DataFrame, store_path: str, checkpoint: str, available_now: bool | str = True):
    """Parse each distinct landed line once and append it to the review store."""
    unique = lines.dropDuplicates(list(LINE_KEYS))
    parsed = parse_reviews(unique, keep=LINE_KEYS)
    writer = parsed.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = _triggered(writer, available_now)
    return writer.start(store_path)


def decoded_requests(stream: DataFrame) -> DataFrame:
    """Requests with request_id '<partition>-<offset>' and the decoded user id; copies dropped."""
    unique = stream.dropDuplicates(["topic_partition", "msg_offset"])
    decoded = decode_requests(unique.select("topic_partition", "msg_offset", "ts", "value")).drop("value")
    request_id = F.concat_ws("-", F.col("topic_partition").cast("string"), F.col("msg_offset").cast("string"))
    return decoded.select(request_id.alias("request_id"), "topic_partition", "msg_offset", "ts", "user_id")


def answer(requests: DataFrame, recommender: Recommender) -> DataFrame:
    """(request_id, user_id, status, scores, asin_list) for each valid request.

    A reviewer for whom no product can be named gets empty lists.
    """
    valid = requests.filter(F.col("user_id").isNotNull())
    # The join reads the lists twice, for reviewers with very many requests and for all others.
    lists = as_lists(recommender.recommend(valid.select("user_id"))).checkpoint(eager=True)
    joined = split_join(valid.select("request_id", "user_id"), lists, "user_id", "left", hot_keys(valid, "user_id"))
    answers = joined.withColumns(
        {
            "status": F.coalesce(F.col("status"), F.lit("ok")),
            "scores": F.coalesce(F.col("scores"), F.array().cast("array<double>")),
            "asin_list": F.coalesce(F.col("asin_list"), F.array().cast("array<string>")),
        }
    )
    return answers.select("request_id", "user_id", "status", "scores", "asin_list")


def response_value() -> Column:
    """The message for a row of ``answer``."""
    return encode_response(F.col("scores"), F.col("asin_list"), F.col("request_id"), F.col("user_id"), F.col("status"))


def serve(
    requests: DataFrame,
    recommender: Recommender,
    out: str,
    checkpoint: str,
    channel: Channel | None = None,
    available_now: bool | str = True,
):
    """Answer a stream of decoded requests; write answers under ``out`` and publish them.

    Each micro-batch's answers are written to ``<out>/batch=<id>``
    (replaced on replay); when ``channel`` is given they are also published
    there as JSON responses.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        target = f"{out}/batch={batch_id}"
        # Answering reads the requests several times; they are kept so that copies are dropped only once.
        kept = batch.select("request_id", "user_id").persist(StorageLevel.DISK_ONLY)
        try:
            answer(kept, recommender).write.mode("overwrite").parquet(target)
        finally:
            kept.unpersist()
        if channel is not None:
            stored = batch.sparkSession.read.parquet(target)
            publish(stored.select(response_value().alias("value")), channel, name=f"batch-{batch_id}")

    writer = requests.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = _triggered(writer, available_now)
    return writer.start()


def decoded_responses_stream(stream: DataFrame) -> DataFrame:
    return decode_responses(stream.select("topic_partition", "msg_offset", "ts", "value")).drop("value")


def first_usable_stream(decoded: DataFrame, out: str, checkpoint: str, available_now: bool | str = True):
    """Running first usable response per user; each trigger's updated rows go to ``out``.

    The final answer per user is the earliest of its emitted rows (an
    earlier, late-arriving response may update a user).
    """
    first = responses.first_usable(decoded)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = first.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = _triggered(writer, available_now)
    return writer.start()


def read_first_usable(spark: SparkSession, out: str) -> DataFrame:
    """The final first usable response per user from ``first_usable_stream`` output."""
    rows = spark.read.parquet(out)
    key = F.struct("ts", "topic_partition", "msg_offset")
    payload = F.struct("topic_partition", "msg_offset", "ts", "scores", "asin_list")
    return rows.groupBy("user_id").agg(F.min_by(payload, key).alias("_f")).select("user_id", "_f.*")
