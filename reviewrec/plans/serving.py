"""Jobs that recommend, and that encode, decode and lay out messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..config import new_location
from ..functions.messages import decode_requests as decode_request_columns
from ..functions.messages import decode_responses as decode_response_columns
from ..functions.messages import encode_request, encode_response
from ..functions.scores import match_percent as percent
from ..operators import recommend as rec
from ..operators import responses
from ..operators.dictionary import dictionary_from_store, index_to_id
from ..sources.models import load_bundle, save_factors_bundle
from .features import requested_users

# The results page waits so long before it shows what has arrived.
PATIENCE_SECONDS = 300.0
COORDS = ("topic_partition", "msg_offset", "ts")


def _model_tables(spark: SparkSession, tables_dir: str):
    return (
        tables.read(spark, tables_dir, "features"),
        tables.read(spark, tables_dir, "user_factors"),
        tables.read(spark, tables_dir, "item_factors"),
    )


def review_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null reviewer ids of the review store."""
    reviews = tables.read(spark, tables_dir, "reviews")
    return reviews.select(F.col("reviewerID").alias("user_id")).filter(F.col("user_id").isNotNull()).distinct()


def recommend_users(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Status and top-k products, scores and match percentages for every reviewer."""
    features, uf, itf = _model_tables(spark, tables_dir)
    return rec.recommend(review_users(spark, tables_dir), features, uf, itf, k)


def save_serving_model(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Save the factor tables at ``path`` with one index per reviewer and one name per product.

    Where the feature store holds several, the smallest one counts.
    """
    features, uf, itf = _model_tables(spark, tables_dir)
    users = dictionary_from_store(features, "reviewerID", "reviewerID_index")
    save_factors_bundle(spark, uf, itf, users, index_to_id(features, "asin", "asin_index"), path)


def recommend_from_bundle(users: DataFrame, path: str, k: int = 3) -> DataFrame:
    """Status and top-k products for the ids in ``users`` (user_id), from the model saved at ``path`` alone."""
    return rec.Recommender.from_bundle(load_bundle(users.sparkSession, path), k).recommend(users)


def recommend_from_saved_model(
    spark: SparkSession, tables_dir: str, path: str | None = None, k: int = 3, user_ids: list[str] | None = None
) -> DataFrame:
    """Status and top-k products for everyone who asked (or for ``user_ids``), without the feature store.

    Without a ``path``, a model is saved from the tables first.  From then on
    only the saved model and its dictionaries are read.
    """
    if path is None:
        path = new_location(spark, "serving-model")
        save_serving_model(spark, tables_dir, path)
    if user_ids is None:
        users = requested_users(spark, tables_dir)
    else:
        users = spark.createDataFrame([(user_id,) for user_id in user_ids], "user_id string")
    return recommend_from_bundle(users, path, k)


def audit_responses(spark: SparkSession, tables_dir: str, patience: float = PATIENCE_SECONDS) -> DataFrame:
    """For every valid request, how many responses it got, and whether the first came within ``patience`` seconds."""
    requests = decode_request_columns(tables.read(spark, tables_dir, "request_log").select(*COORDS, "value"))
    return responses.match_requests(requests, decoded_responses(spark, tables_dir), patience)


def busiest_reviewer(features: DataFrame) -> DataFrame:
    """The reviewer with the most feature rows (ties: the smallest id), as one row."""
    counts = features.groupBy("reviewerID").agg(F.count("*").alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col("reviewerID").asc()).limit(1).select(F.col("reviewerID").alias("user_id"))


def recommend_one_user(spark: SparkSession, tables_dir: str, user_id: str | None = None, k: int = 3) -> DataFrame:
    """The top-k products for one reviewer (by default the busiest one in the feature store)."""
    features, uf, itf = _model_tables(spark, tables_dir)
    if user_id is None:
        users = busiest_reviewer(features)
    else:
        users = spark.createDataFrame([(user_id,)], "user_id string")
    return rec.recommend(users, features, uf, itf, k)


def decode_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request message with its decoded reviewer id (null when not a JSON string)."""
    log = tables.read(spark, tables_dir, "request_log").select(*COORDS, "value")
    return decode_request_columns(log).drop("value")


def encode_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct reviewer id of the review store as a request message value."""
    users = review_users(spark, tables_dir)
    return users.select("user_id", encode_request(F.col("user_id")).alias("value"))


def request_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct reviewers per outcome: ok, unknown_user, cold_user, invalid.

    Requests are counted per reviewer first (combined map-side, so a reviewer
    sending a large share of requests costs nothing extra); only one row per
    reviewer meets the feature store and the factors.
    """
    features, uf, _ = _model_tables(spark, tables_dir)
    log = tables.read(spark, tables_dir, "request_log").dropDuplicates(["topic_partition", "msg_offset"])
    per_user = decode_request_columns(log.select("value")).groupBy("user_id").agg(F.count("*").alias("_n"))
    status = rec.classify_users(per_user.filter(F.col("user_id").isNotNull()).select("user_id"), features, uf)
    joined = per_user.join(status.select("user_id", "status"), "user_id", "left")
    outcome = F.when(F.col("user_id").isNull(), F.lit("invalid")).otherwise(F.col("status"))
    return joined.withColumn("status", outcome).groupBy("status").agg(
        F.sum("_n").cast("bigint").alias("requests"), F.count("user_id").alias("users")
    )


def decoded_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = tables.read(spark, tables_dir, "response_log").select(*COORDS, "value")
    return decode_response_columns(log).drop("value")


def decode_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every response message decoded into request, user, status, scores and products."""
    return decoded_responses(spark, tables_dir).select(
        *COORDS, "request_id", "user_id", "status", "scores", "asin_list"
    )


def encode_responses(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Each reviewer's recommendations as one JSON response."""
    lists = rec.as_lists(recommend_users(spark, tables_dir, k))
    value = encode_response(F.col("scores"), F.col("asin_list"), user_id=F.col("user_id"), status=F.col("status"))
    return lists.select("user_id", value.alias("value"))


def match_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each response score with its match percentage, by position."""
    decoded = decoded_responses(spark, tables_dir).filter(F.col("scores").isNotNull())
    exploded = decoded.select("topic_partition", "msg_offset", F.posexplode("scores").alias("_pos", "score"))
    return exploded.select(
        "topic_partition",
        "msg_offset",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("score").cast("double").alias("score"),
        percent(F.col("score")).alias("match_pct"),
    )


def response_slots(spark: SparkSession, tables_dir: str, k: int = 3, reverse: bool = False) -> DataFrame:
    """Each response's products paired with its scores by position."""
    decoded = decoded_responses(spark, tables_dir).filter(F.col("scores").isNotNull() & F.col("asin_list").isNotNull())
    return responses.slots(decoded, k, reverse).select("topic_partition", "msg_offset", "slot", "item_id", "score")


def response_slots_reversed(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The results page's own layout: the last k positions of each response, last first."""
    return response_slots(spark, tables_dir, k, reverse=True)


def first_usable_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the first response whose score and product lists are both non-empty."""
    first = responses.first_usable(decoded_responses(spark, tables_dir))
    return first.select("user_id", "topic_partition", "msg_offset", "ts", "scores", "asin_list")


def show_recommendations(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Per user, the first usable response laid out as ranked slots with match percentages."""
    first = responses.first_usable(decoded_responses(spark, tables_dir))
    return responses.show_slots(first, k)


# SQL (DuckDB, with the tables as views by name) stating exactly what the
# jobs above return; the tests compare the jobs with it.
_TRIMMED = "trim(value, ' ' || chr(9) || chr(10) || chr(13))"
_REQUEST_USER = f"CASE WHEN json_valid({_TRIMMED}) AND json_type({_TRIMMED}) = 'VARCHAR' THEN json_extract_string({_TRIMMED}, '$') END"
_DOT = "list_sum(list_transform(list_zip(uf.features, itf.features), lambda p: CAST(p[1] AS DOUBLE) * CAST(p[2] AS DOUBLE)))"
_PCT = "CASE WHEN {s} IS NULL OR isnan({s}) THEN NULL ELSE least(abs(round_even(CAST({s} AS DOUBLE) * 10, 1)), 100.0) END"

DECODE_REQUESTS_SQL = f"SELECT topic_partition, msg_offset, ts, {_REQUEST_USER} AS user_id FROM request_log"

RECOMMEND_USERS_SQL = f"""
WITH users AS (SELECT DISTINCT reviewerID AS user_id FROM reviews WHERE reviewerID IS NOT NULL),
     dict AS (SELECT reviewerID, min(reviewerID_index) AS idx FROM features GROUP BY reviewerID),
     names AS (SELECT asin_index, min(asin) AS item_id FROM features GROUP BY asin_index),
     cls AS (
       SELECT users.user_id, dict.idx,
              CASE WHEN dict.idx IS NULL THEN 'unknown_user'
                   WHEN dict.idx NOT IN (SELECT id FROM user_factors) THEN 'cold_user' ELSE 'ok' END AS status
       FROM users LEFT JOIN dict ON dict.reviewerID = users.user_id),
     scored AS (
       SELECT cls.user_id, names.item_id, CAST({_DOT} AS FLOAT) AS score,
              row_number() OVER (PARTITION BY cls.user_id ORDER BY {_DOT} DESC, itf.id) AS rank
       FROM cls JOIN user_factors uf ON uf.id = cls.idx
       CROSS JOIN item_factors itf JOIN names ON names.asin_index = itf.id
       WHERE cls.status = 'ok')
SELECT user_id, 'ok' AS status, CAST(rank AS INTEGER) AS rank, item_id, score, {_PCT.format(s="score")} AS match_pct
FROM scored WHERE rank <= 3
UNION ALL
SELECT user_id, status, NULL, NULL, NULL, NULL FROM cls WHERE status <> 'ok'
"""

REQUEST_STATUS_COUNTS_SQL = f"""
WITH req AS (SELECT DISTINCT topic_partition, msg_offset, {_REQUEST_USER} AS user_id FROM request_log),
     dict AS (SELECT reviewerID, min(reviewerID_index) AS idx FROM features GROUP BY reviewerID),
     s AS (SELECT req.user_id,
                  CASE WHEN req.user_id IS NULL THEN 'invalid'
                       WHEN dict.idx IS NULL THEN 'unknown_user'
                       WHEN dict.idx NOT IN (SELECT id FROM user_factors) THEN 'cold_user' ELSE 'ok' END AS status
           FROM req LEFT JOIN dict ON dict.reviewerID = req.user_id)
SELECT status, count(*) AS requests, count(DISTINCT user_id) AS users FROM s GROUP BY status
"""

MATCH_PERCENT_SQL = f"""
WITH r AS (SELECT topic_partition, msg_offset, CAST(value AS JSON) AS j FROM response_log
           WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.scores') = 'ARRAY'),
     e AS (SELECT topic_partition, msg_offset, unnest(range(CAST(json_array_length(j, '$.scores') AS BIGINT))) AS p, j FROM r),
     v AS (SELECT topic_partition, msg_offset, CAST(p + 1 AS INTEGER) AS position,
                  CASE WHEN json_type(j, '$.scores[' || p || ']') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                       THEN CAST(json_extract(j, '$.scores[' || p || ']') AS DOUBLE) END AS score
           FROM e)
SELECT topic_partition, msg_offset, position, score, {_PCT.format(s="score")} AS match_pct FROM v
"""

RECOMMEND_ONE_USER_SQL = RECOMMEND_USERS_SQL.replace(
    "users AS (SELECT DISTINCT reviewerID AS user_id FROM reviews WHERE reviewerID IS NOT NULL)",
    "users AS (SELECT reviewerID AS user_id FROM features GROUP BY reviewerID ORDER BY count(*) DESC, reviewerID LIMIT 1)",
)

_REQUESTED = f"users AS (SELECT DISTINCT {_REQUEST_USER} AS user_id FROM request_log WHERE {_REQUEST_USER} IS NOT NULL)"
RECOMMEND_FROM_SAVED_MODEL_SQL = RECOMMEND_USERS_SQL.replace(
    "users AS (SELECT DISTINCT reviewerID AS user_id FROM reviews WHERE reviewerID IS NOT NULL)", _REQUESTED
)

AUDIT_RESPONSES_SQL = f"""
WITH req AS (SELECT DISTINCT topic_partition || '-' || msg_offset AS request_id, ts, {_REQUEST_USER} AS user_id FROM request_log),
     res AS (SELECT DISTINCT topic_partition, msg_offset, ts,
                    CASE WHEN json_valid({_TRIMMED}) AND json_type({_TRIMMED}) = 'OBJECT' AND json_type({_TRIMMED}, '$.request_id') = 'VARCHAR'
                         THEN json_extract_string({_TRIMMED}, '$.request_id') END AS request_id
             FROM response_log),
     j AS (SELECT req.request_id, user_id, count(res.msg_offset) AS responses,
                  (epoch_us(min(res.ts)) - epoch_us(any_value(req.ts))) / 1e6 AS wait_seconds
           FROM req LEFT JOIN res USING (request_id) WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN responses = 0 THEN 'unanswered' WHEN wait_seconds > 300 THEN 'late' ELSE 'in_time' END AS outcome FROM j
"""
