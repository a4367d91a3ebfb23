"""Jobs that look after what is stored: erasing reviewers, and replacing the model in service."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..config import folder_names, new_location
from ..functions.messages import decode_requests, decode_responses
from ..functions.random import DEFAULT_SEED
from ..functions.scores import dot
from ..operators import factors, sampling
from ..operators.joins import hot_keys, split_join
from ..sources import models
from ..tables import ROW_ID
from .model import store_dictionaries, stored_features

# Requests in this partition of the request topic ask for erasure.
ERASURE_PARTITION = 0
TABLES = ("reviews", "features", "user_factors", "request_log", "response_log")


def without_reviewers(kept: dict[str, DataFrame], erased: DataFrame) -> dict[str, DataFrame]:
    """The five tables without everything that belongs to the reviewers in ``erased`` (one column, user_id).

    A reviewer's factors are found through their feature rows.  Rows whose
    reviewer can't be read stay.
    """
    by_id = {name: erased.select(F.col("user_id").alias(name)) for name in ("reviewerID", "_user")}
    indices = kept["features"].join(by_id["reviewerID"], "reviewerID", "left_semi").select(F.col("reviewerID_index").alias("id")).distinct()
    requests = decode_requests(kept["request_log"], out_col="_user")
    responses = kept["response_log"].withColumn("_row", F.struct(*kept["response_log"].columns))
    responses = decode_responses(responses).select("_row", F.col("user_id").alias("_user"))
    return {
        "reviews": kept["reviews"].join(by_id["reviewerID"], "reviewerID", "left_anti").select(kept["reviews"].columns),
        "features": kept["features"].join(by_id["reviewerID"], "reviewerID", "left_anti").select(kept["features"].columns),
        "user_factors": kept["user_factors"].join(indices, "id", "left_anti"),
        "request_log": requests.join(by_id["_user"], "_user", "left_anti").select(kept["request_log"].columns),
        "response_log": responses.join(by_id["_user"], "_user", "left_anti").select("_row.*"),
    }


def erase_reviewers(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Store all tables that hold reviewers' data at ``location``, without the reviewers who asked to be erased.

    Returns per table its rows before, the rows erased and the rows left.
    """
    location = location or new_location(spark, "after-erasure")
    before = {name: tables.read(spark, tables_dir, name) for name in TABLES}
    asked = decode_requests(before["request_log"].filter(F.col("topic_partition") == ERASURE_PARTITION))
    asked = asked.select("user_id").filter("user_id is not null").distinct()
    rows = []
    for name, left in without_reviewers(before, asked).items():
        left.write.parquet(tables.path_of(location, name))
        counts = before[name].count(), tables.read(spark, location, name).count()
        rows.append((name, counts[0], counts[0] - counts[1], counts[1]))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, erased bigint, rows_left bigint")


def model_in_service(spark: SparkSession, location: str) -> str | None:
    """The path of the model that serving should load, by the latest note under ``location``."""
    notes = [name for name in folder_names(spark, location) if name.isdigit() and "_SUCCESS" in folder_names(spark, f"{location}/{name}")]
    return spark.read.text(f"{location}/{max(notes, key=int)}").first()[0] if notes else None


def put_in_service(spark: SparkSession, location: str, path: str) -> None:
    """Note that serving should load the model at ``path`` from now on; earlier notes stay as a history."""
    latest = max([0, *(int(name) for name in folder_names(spark, location) if name.isdigit())])
    spark.createDataFrame([(path,)], "value string").coalesce(1).write.text(f"{location}/{latest + 1}")


def compare_models(rows: DataFrame, present: tuple[DataFrame, DataFrame], new: tuple[DataFrame, DataFrame]) -> DataFrame:
    """The errors of two models (user and item factors) on the rows that both can score.

    One row per model: model ('present' or 'new'), scored_rows, rmse and
    in_service, true for the one with the lower error, or for the present one.
    """
    def side(tables: tuple[DataFrame, DataFrame], at: int, key: str, name: str) -> DataFrame:
        return tables[at].select(F.col("id").cast("bigint").alias(key), F.col("features").alias(name))

    items = side(present, 1, factors.ITEM, "_i_present").join(side(new, 1, factors.ITEM, "_i_new"), factors.ITEM)
    users = side(present, 0, factors.USER, "_u_present").join(side(new, 0, factors.USER, "_u_new"), factors.USER)
    judged = split_join(rows, items, factors.ITEM, "inner", hot_keys(rows, factors.ITEM)).join(users, factors.USER)
    errors = {name: F.pow(F.col(factors.RATING) - dot(F.col(f"_u_{name}"), F.col(f"_i_{name}")), 2) for name in ("present", "new")}
    found = judged.agg(F.count("*").alias("n"), *(F.sqrt(F.avg(error)).alias(name) for name, error in errors.items()))
    better = F.coalesce(F.col("new") < F.col("present"), F.lit(False))
    both = F.array(
        F.struct(F.lit("present").alias("model"), F.col("n").alias("scored_rows"), F.col("present").alias("rmse"), (~better).alias("in_service")),
        F.struct(F.lit("new").alias("model"), F.col("n").alias("scored_rows"), F.col("new").alias("rmse"), better.alias("in_service")),
    )
    return found.select(F.inline(both))


def promote_model(
    spark: SparkSession, tables_dir: str, service: str | None = None, path: str | None = None,
    seed: int = DEFAULT_SEED, num_blocks: int = factors.NUM_BLOCKS,
) -> DataFrame:
    """Train a new model, save it at ``path``, and put it in service if it beats the present one on held-out ratings.

    ``service`` is the folder that says which model serving loads; the present
    model itself stays as it is.  Returns both models' errors and which one is
    in service.
    """
    path, service = path or new_location(spark, "model"), service or new_location(spark, "service")
    features = stored_features(spark, tables_dir, row_id=True)
    sides = sampling.split(features, ROW_ID, (0.8, 0.2), seed).persist(StorageLevel.MEMORY_AND_DISK)
    present = tables.read(spark, tables_dir, "user_factors"), tables.read(spark, tables_dir, "item_factors")
    new = present[0].limit(0), present[1].limit(0)
    train = sides.filter("side = 'train'")
    if not train.isEmpty():
        model = factors.train(train, seed=seed, num_blocks=num_blocks)
        models.save_bundle(models.ModelBundle(model, *store_dictionaries(features)), path)
        saved = models.load_bundle(spark, path)
        new = saved.user_factors, saved.item_factors
    report = compare_models(sides.filter("side = 'test'"), present, new)
    # Two rows: compute them now so that the split can be released.
    rows = report.collect()
    sides.unpersist()
    if any(row["model"] == "new" and row["in_service"] for row in rows):
        put_in_service(spark, service, path)
    return spark.createDataFrame(rows, report.schema)


# SQL (DuckDB, with the tables as views by name) stating exactly what the
# job above returns; the tests compare the job with it.
_TRIMMED = "trim(value, ' ' || chr(9) || chr(10) || chr(13))"
_REQUEST_USER = f"CASE WHEN json_valid({_TRIMMED}) AND json_type({_TRIMMED}) = 'VARCHAR' THEN json_extract_string({_TRIMMED}, '$') END"
_RESPONSE_USER = (
    f"CASE WHEN json_valid({_TRIMMED}) AND json_type({_TRIMMED}) = 'OBJECT' AND json_type({_TRIMMED}, '$.user_id') = 'VARCHAR' "
    f"THEN json_extract_string({_TRIMMED}, '$.user_id') END"
)

ERASE_REVIEWERS_SQL = f"""
WITH e AS (SELECT DISTINCT {_REQUEST_USER} AS u FROM request_log WHERE topic_partition = 0 AND {_REQUEST_USER} IS NOT NULL),
     hit AS (
       SELECT 'reviews' AS table_name, reviewerID IS NOT NULL AND reviewerID IN (SELECT u FROM e) AS gone FROM reviews
       UNION ALL SELECT 'features', reviewerID IN (SELECT u FROM e) FROM features
       UNION ALL SELECT 'user_factors', id IN (SELECT reviewerID_index FROM features WHERE reviewerID IN (SELECT u FROM e)) FROM user_factors
       UNION ALL SELECT 'request_log', coalesce({_REQUEST_USER} IN (SELECT u FROM e), false) FROM request_log
       UNION ALL SELECT 'response_log', coalesce({_RESPONSE_USER} IN (SELECT u FROM e), false) FROM response_log)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (gone) AS erased, count(*) FILTER (NOT gone) AS rows_left FROM hit GROUP BY table_name
"""
