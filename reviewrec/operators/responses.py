"""Working with decoded response messages: display slots and first usable response."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.scores import match_percent


def usable(scores: Column, asin_list: Column) -> Column:
    return (F.size(scores) > 0) & (F.size(asin_list) > 0) & scores.isNotNull() & asin_list.isNotNull()


def slots(df: DataFrame, k: int = 3, reverse: bool = False, scores: str = "scores", asins: str = "asin_list") -> DataFrame:
    """Pair products with scores by position into up to k display slots.

    Slot i pairs asin_list[i] with scores[i] (1-based), for i up to the
    shorter list or k.  With ``reverse`` the last position comes first.
    Adds columns slot, item_id and score; rows with empty lists give no row.
    """
    n = F.least(F.size(scores), F.size(asins))
    m = F.least(n, F.lit(k))
    base = df.withColumn("_n", n).withColumn("_slots", F.when(F.col("_n") > 0, F.sequence(F.lit(1), m)))
    exploded = base.withColumn("slot", F.explode("_slots"))
    pos = F.col("_n") - F.col("slot") + 1 if reverse else F.col("slot")
    return exploded.withColumns(
        {
            "item_id": F.element_at(F.col(asins), pos),
            "score": F.element_at(F.col(scores), pos).cast("double"),
        }
    ).drop("_n", "_slots").withColumn("slot", F.col("slot").cast("int"))


def first_usable(
    decoded: DataFrame,
    by: str = "user_id",
    order=("ts", "topic_partition", "msg_offset"),
) -> DataFrame:
    """Per ``by`` value, the usable response first in ``order``.

    A pure aggregation (``min_by`` over the ordering struct), so it is
    combined map-side and also runs as a streaming aggregation.
    """
    ok = decoded.filter(F.col(by).isNotNull() & usable(F.col("scores"), F.col("asin_list")))
    key = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in order], F.col("scores"), F.col("asin_list"))
    return ok.groupBy(by).agg(F.min_by(payload, key).alias("_first")).select(by, "_first.*")


def show_slots(first: DataFrame, k: int = 3, scale: float = 10.0) -> DataFrame:
    """(user_id, slot, item_id, score, match_pct) from first usable responses."""
    laid = slots(first, k)
    return laid.select("user_id", "slot", "item_id", "score", match_percent(F.col("score"), scale).alias("match_pct"))


def match_requests(requests: DataFrame, responses: DataFrame, patience: float) -> DataFrame:
    """One row per valid request with the responses that name it.

    ``requests`` (topic_partition, msg_offset, ts, user_id) and ``responses``
    (the same coordinates and request_id) may hold redelivered copies; each
    message counts once.  Returns request_id, user_id, responses,
    wait_seconds (from the request to the earliest response, null without one)
    and outcome: 'unanswered', 'late' after more than ``patience`` seconds, or
    'in_time'.
    """
    message = ["topic_partition", "msg_offset"]
    asked = requests.filter(F.col("user_id").isNotNull()).dropDuplicates(message)
    asked = asked.select(F.concat_ws("-", *message).alias("request_id"), "user_id", F.col("ts").alias("_asked"))
    # Responses are counted per request first, so requests answered very often cost nothing extra.
    answers = (
        responses.filter(F.col("request_id").isNotNull()).dropDuplicates(message)
        .groupBy("request_id").agg(F.count("*").alias("_answers"), F.min("ts").alias("_first"))
    )
    wait = (F.unix_micros("_first") - F.unix_micros("_asked")) / F.lit(1e6)
    outcome = F.when(F.col("responses") == 0, "unanswered").when(F.col("wait_seconds") > patience, "late").otherwise("in_time")
    return asked.join(answers, "request_id", "left").select(
        "request_id", "user_id", F.coalesce("_answers", F.lit(0)).alias("responses"), wait.alias("wait_seconds")
    ).withColumn("outcome", outcome)
