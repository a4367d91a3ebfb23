"""Jobs that train, save, load, score and evaluate the factor model."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..config import ensure_checkpointing, new_location
from ..functions.random import DEFAULT_SEED
from ..operators import factors, sampling, stats
from ..operators.dictionary import index_to_id
from ..operators.fold_in import fold_in
from ..operators.identity import with_content_id
from ..operators.similar import closest_rated, similar_items
from ..schema import FEATURE_COLUMNS, REVIEW_ID
from ..sources import models
from ..tables import ROW_ID
from .features import build_features_from, usable_ratings


def stored_features(spark: SparkSession, tables_dir: str, row_id: bool = False) -> DataFrame:
    """The feature rows; with ``row_id``, each has an id for seeded draws."""
    df = tables.read(spark, tables_dir, "features", row_id=row_id)
    return with_content_id(df.select(*FEATURE_COLUMNS, ROW_ID)) if row_id else df.select(*FEATURE_COLUMNS)


def _factors(spark: SparkSession, tables_dir: str):
    return tables.read(spark, tables_dir, "user_factors"), tables.read(spark, tables_dir, "item_factors")


def store_dictionaries(features: DataFrame):
    """The distinct (reviewerID, reviewerID_index) and (asin, asin_index) pairs of a feature store.

    A consistent store has one pair per id and per index; all pairs are kept
    so that a saved bundle decodes exactly as its feature store does.
    """
    users = features.select("reviewerID", "reviewerID_index").distinct()
    items = features.select("asin", "asin_index").distinct()
    return users, items


def train_als(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, num_blocks: int = factors.NUM_BLOCKS) -> DataFrame:
    """Rank-5 non-negative factors for every reviewer and product in the feature store.

    ``num_blocks`` should grow with the ratings, as ``operators.factors.train`` says; this holds for all jobs that train.
    """
    model = factors.train(stored_features(spark, tables_dir), seed=seed, num_blocks=num_blocks)
    return factors.factor_rows(model)


def predict_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature row scored by the saved model; NaN where a factor is missing."""
    uf, itf = _factors(spark, tables_dir)
    return factors.predict(stored_features(spark, tables_dir), uf, itf, cold_start="nan")


def predict_drop_cold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows scored by the saved model; rows it cannot score are removed."""
    uf, itf = _factors(spark, tables_dir)
    return factors.predict(stored_features(spark, tables_dir), uf, itf, cold_start="drop")


def rmse_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """scored_rows, dropped_rows and rmse of the saved model over the feature store."""
    features = stored_features(spark, tables_dir)
    uf, itf = _factors(spark, tables_dir)
    scored = factors.rmse(factors.predict(features, uf, itf, cold_start="drop"))
    total = features.select(F.count("*")).scalar()
    return scored.select(
        "scored_rows",
        (total - F.col("scored_rows")).alias("dropped_rows"),
        F.when(F.col("scored_rows") > 0, F.col("rmse")).alias("rmse"),
    )


def cold_start_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the feature store the saved model cannot score."""
    uf, itf = _factors(spark, tables_dir)
    return stats.cold_start_report(stored_features(spark, tables_dir), uf, itf)


def model_over_factors(spark: SparkSession, tables_dir: str):
    uf, itf = _factors(spark, tables_dir)
    return models.from_factors(spark, uf, itf)


def top_items(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k best products for each trained reviewer index of the feature store."""
    model = model_over_factors(spark, tables_dir)
    users = stored_features(spark, tables_dir).select("reviewerID_index").distinct()
    return factors.top_k(model, users, k)


def top_items_all_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k best products for every reviewer of the saved model."""
    model = model_over_factors(spark, tables_dir)
    users = model.userFactors.select(F.col("id").alias("reviewerID_index"))
    return factors.top_k(model, users, k)


def unzip_recommendations(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Each reviewer's ranked recommendations as parallel index and score arrays."""
    return factors.unzip(top_items(spark, tables_dir, k))


def save_model(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Save the factor tables with both dictionaries as a bundle; read it back decoded."""
    path = path or new_location(spark, "model")
    features = stored_features(spark, tables_dir)
    uf, itf = _factors(spark, tables_dir)
    users, items = store_dictionaries(features)
    models.save_factors_bundle(spark, uf, itf, users, items, path)
    bundle = models.load_bundle(spark, path)
    return decoded_factors(bundle)


def fold_in_reviewers(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Factors for the reviewers whom the saved model lacks, and a model at ``path`` that has them as well.

    The factors that the model has already stay as they are.
    """
    features = stored_features(spark, tables_dir)
    uf, itf = _factors(spark, tables_dir)
    untrained = features.join(uf.select(F.col("id").alias("reviewerID_index")), "reviewerID_index", "left_anti")
    ensure_checkpointing(spark)
    added = fold_in(untrained, itf).checkpoint(eager=True)
    both = uf.select("id", "features").unionByName(
        added.select(F.col("user_idx").alias("id"), F.col("features").cast("array<float>").alias("features"))
    )
    models.save_factors_bundle(spark, both, itf, *store_dictionaries(features), path or new_location(spark, "model"))
    return added


def similar_products(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most similar products of every product of the saved model, with their ids."""
    _, itf = _factors(spark, tables_dir)
    names = index_to_id(stored_features(spark, tables_dir), "asin", "asin_index")
    own = names.select(F.col("asin_index").alias("item_idx"), F.col("asin").alias("item_id"))
    other = names.select(F.col("asin_index").alias("similar_idx"), F.col("asin").alias("similar_id"))
    found = similar_items(itf, k).join(own, "item_idx", "left").join(other, "similar_idx", "left")
    return found.select("item_idx", "rank", "item_id", "similar_idx", "similar_id", "similarity")


def recommendation_reach(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """How many reviewers get each product of the saved model among their ``k`` best, or as the best."""
    features, (_, itf) = stored_features(spark, tables_dir), _factors(spark, tables_dir)
    reached = top_items_all_users(spark, tables_dir, k).groupBy("item_idx").agg(
        F.count("*").alias("reviewers"), F.count_if(F.col("rank") == 1).alias("first_place")
    )
    known = features.groupBy(F.col("asin_index").alias("item_idx")).agg(F.min("asin").alias("item_id"), F.count("*").alias("ratings"))
    every = itf.select(F.col("id").cast("bigint").alias("item_idx")).join(reached, "item_idx", "left").join(known, "item_idx", "left")
    return every.select("item_idx", "item_id", *(F.coalesce(name, F.lit(0)).alias(name) for name in ("reviewers", "first_place", "ratings")))


def explain_recommendations(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For each recommendation, the product among those the reviewer has rated that it resembles most."""
    features, (_, itf) = stored_features(spark, tables_dir), _factors(spark, tables_dir)
    ensure_checkpointing(spark)
    recommended = top_items(spark, tables_dir, k).select("user_idx", "rank", "item_idx").checkpoint(eager=True)
    names = index_to_id(features, "asin", "asin_index")
    own = names.select(F.col("asin_index").alias("item_idx"), F.col("asin").alias("item_id"))
    because = names.select(F.col("asin_index").alias("because_idx"), F.col("asin").alias("because_id"))
    rated = features.select(F.col("reviewerID_index").alias("user_idx"), F.col("asin_index").alias("because_idx")).distinct()
    reasons = closest_rated(recommended, rated, itf)
    found = recommended.join(reasons, ["user_idx", "rank"], "left").join(own, "item_idx", "left").join(because, "because_idx", "left")
    return found.select("user_idx", "rank", "item_idx", "item_id", "because_idx", "because_id", "similarity")


def decoded_factors(bundle: models.ModelBundle) -> DataFrame:
    """(side, idx, id_text, features) for every factor row of a bundle."""
    users = bundle.user_factors.select(F.lit("user").alias("side"), F.col("id").cast("bigint").alias("idx"), "features").join(
        bundle.user_dictionary.groupBy(F.col("reviewerID_index").cast("bigint").alias("idx")).agg(F.min("reviewerID").alias("id_text")),
        "idx",
        "left",
    )
    items = bundle.item_factors.select(F.lit("item").alias("side"), F.col("id").cast("bigint").alias("idx"), "features").join(
        bundle.item_dictionary.groupBy(F.col("asin_index").cast("bigint").alias("idx")).agg(F.min("asin").alias("id_text")),
        "idx",
        "left",
    )
    return users.unionByName(items).select("side", "idx", "id_text", "features")


def load_model(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Load the bundle saved at ``path`` and score every feature row it can.

    Loading reads the factors back exactly, so the predictions equal those
    of the factors before saving.
    """
    bundle = models.load_bundle(spark, path)
    scored = factors.predict(stored_features(spark, tables_dir), bundle.user_factors, bundle.item_factors, cold_start="drop")
    return scored.select("reviewerID_index", "asin_index", "prediction")


def evaluate_split(
    spark: SparkSession,
    features: DataFrame,
    model_path: str,
    user_dict: DataFrame,
    item_dict: DataFrame,
    seed: int = DEFAULT_SEED,
    id_col: str = ROW_ID,
    num_blocks: int = factors.NUM_BLOCKS,
) -> DataFrame:
    """Split 80/20, train on train, save the bundle, score test with the saved model.

    ``features`` needs a row-id column ``id_col``.  One row: train_rows,
    test_rows, scored_rows, dropped_rows, rmse.
    """
    sides = sampling.split(features, id_col, (0.8, 0.2), seed).persist(StorageLevel.MEMORY_AND_DISK)
    train = sides.filter(F.col("side") == "train")
    test = sides.filter(F.col("side") == "test")
    model = factors.train(train, seed=seed, num_blocks=num_blocks)
    models.save_bundle(models.ModelBundle(model, user_dict, item_dict), model_path)
    saved = models.load_bundle(spark, model_path)
    scored = factors.rmse(factors.predict(test, saved.user_factors, saved.item_factors, cold_start="drop"))
    counts = sides.agg(
        F.count_if(F.col("side") == "train").alias("train_rows"),
        F.count_if(F.col("side") == "test").alias("test_rows"),
    )
    report = counts.select(
        "train_rows",
        "test_rows",
        scored.select("scored_rows").scalar().alias("scored_rows"),
        (F.col("test_rows") - scored.select("scored_rows").scalar()).alias("dropped_rows"),
        scored.select("rmse").scalar().alias("rmse"),
    )
    # The report is one row: compute it now so the split can be released.
    row = report.first()
    sides.unpersist()
    return spark.createDataFrame([row], report.schema)


def train_and_evaluate(
    spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, num_blocks: int = factors.NUM_BLOCKS
) -> DataFrame:
    """Split the feature store 80/20, train, save the bundle and report held-out RMSE."""
    features = stored_features(spark, tables_dir, row_id=True)
    users, items = store_dictionaries(features)
    return evaluate_split(spark, features, new_location(spark, "model"), users, items, seed, num_blocks=num_blocks)


def split_rating_sides(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """How the train and test sides of the 80/20 split differ in rows, users and products."""
    sides = sampling.split(stored_features(spark, tables_dir, row_id=True), ROW_ID, (0.8, 0.2), seed)
    return stats.split_sides(sides)


def retrain_from_store(
    spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, num_blocks: int = factors.NUM_BLOCKS
) -> DataFrame:
    """Rebuild features from the review store, train and evaluate, save a new bundle."""
    reviews = with_content_id(usable_ratings(tables.read(spark, tables_dir, "reviews", row_id=True)))
    location = new_location(spark, "retrain")
    build_features_from(spark, reviews, location, seed)
    stored = spark.read.parquet(f"{location}/features")
    users = spark.read.parquet(f"{location}/user_dictionary")
    items = spark.read.parquet(f"{location}/item_dictionary")
    out = evaluate_split(spark, stored, f"{location}/model", users, items, seed, id_col=REVIEW_ID, num_blocks=num_blocks)
    feature_rows = stored.select(F.count("*")).scalar()
    return out.select(feature_rows.alias("feature_rows"), *out.columns)


# SQL (DuckDB, with the tables as views by name) stating exactly what the
# jobs above return; the tests compare the jobs with it.
_DOT = "list_sum(list_transform(list_zip(u.features, i.features), lambda p: CAST(p[1] AS DOUBLE) * CAST(p[2] AS DOUBLE)))"

PREDICT_RATINGS_SQL = f"""
SELECT f.asin, f.reviewerID, f.overall, f.asin_index, f.reviewerID_index,
       CASE WHEN u.id IS NULL OR i.id IS NULL THEN CAST('NaN' AS FLOAT) ELSE CAST({_DOT} AS FLOAT) END AS prediction
FROM features f
LEFT JOIN user_factors u ON u.id = f.reviewerID_index
LEFT JOIN item_factors i ON i.id = f.asin_index
"""

PREDICT_DROP_COLD_SQL = f"""
SELECT f.asin, f.reviewerID, f.overall, f.asin_index, f.reviewerID_index, CAST({_DOT} AS FLOAT) AS prediction
FROM features f
JOIN user_factors u ON u.id = f.reviewerID_index
JOIN item_factors i ON i.id = f.asin_index
"""

RMSE_SAVED_MODEL_SQL = f"""
WITH p AS ({PREDICT_DROP_COLD_SQL})
SELECT count(*) AS scored_rows,
       (SELECT count(*) FROM features) - count(*) AS dropped_rows,
       sqrt(avg(power(overall - CAST(prediction AS DOUBLE), 2))) AS rmse
FROM p
"""

COLD_START_REPORT_SQL = """
WITH t AS (
  SELECT f.reviewerID_index AS u, f.asin_index AS i,
         f.reviewerID_index NOT IN (SELECT id FROM user_factors) AS cu,
         f.asin_index NOT IN (SELECT id FROM item_factors) AS ci
  FROM features f)
SELECT count(*) AS rows,
       count(*) FILTER (WHERE cu) AS cold_user_rows,
       count(*) FILTER (WHERE ci) AS cold_item_rows,
       count(*) FILTER (WHERE cu OR ci) AS cold_rows,
       count(DISTINCT u) FILTER (WHERE cu) AS cold_users,
       count(DISTINCT i) FILTER (WHERE ci) AS cold_items,
       (SELECT count(*) FROM user_factors WHERE id IN (SELECT reviewerID_index FROM features)) AS trained_users,
       (SELECT count(*) FROM item_factors WHERE id IN (SELECT asin_index FROM features)) AS trained_items
FROM t
"""

TOP_ITEMS_SQL = f"""
WITH s AS (
  SELECT u.id AS user_idx, i.id AS item_idx, CAST({_DOT} AS FLOAT) AS score,
         row_number() OVER (PARTITION BY u.id ORDER BY {_DOT} DESC, i.id) AS rank
  FROM user_factors u, item_factors i
  WHERE u.id IN (SELECT reviewerID_index FROM features))
SELECT user_idx, CAST(rank AS INTEGER) AS rank, item_idx, score FROM s WHERE rank <= 3
"""

TOP_ITEMS_ALL_USERS_SQL = f"""
WITH s AS (
  SELECT u.id AS user_idx, i.id AS item_idx, CAST({_DOT} AS FLOAT) AS score,
         row_number() OVER (PARTITION BY u.id ORDER BY {_DOT} DESC, i.id) AS rank
  FROM user_factors u, item_factors i)
SELECT user_idx, CAST(rank AS INTEGER) AS rank, item_idx, score FROM s WHERE rank <= 10
"""

SAVE_MODEL_SQL = """
SELECT 'user' AS side, u.id AS idx, (SELECT min(reviewerID) FROM features f WHERE f.reviewerID_index = u.id) AS id_text, u.features
FROM user_factors u
UNION ALL
SELECT 'item', i.id, (SELECT min(asin) FROM features f WHERE f.asin_index = i.id), i.features
FROM item_factors i
"""

UNZIP_RECOMMENDATIONS_SQL = f"""
WITH t AS ({TOP_ITEMS_SQL})
SELECT user_idx, list(item_idx ORDER BY rank) AS item_idxs, list(score ORDER BY rank) AS scores
FROM t GROUP BY user_idx
"""

SIMILAR_PRODUCTS_SQL = """
WITH v AS (SELECT id, features, sqrt(list_sum(list_transform(features, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS norm FROM item_factors),
     s AS (SELECT a.id AS item_idx, b.id AS similar_idx,
                  round(list_sum(list_transform(list_zip(a.features, b.features), lambda p: CAST(p[1] AS DOUBLE) * CAST(p[2] AS DOUBLE))) / a.norm / b.norm, 6) AS similarity
           FROM v a JOIN v b ON a.id <> b.id WHERE a.norm > 0 AND b.norm > 0),
     r AS (SELECT *, row_number() OVER (PARTITION BY item_idx ORDER BY similarity DESC, similar_idx) AS rank FROM s),
     names AS (SELECT asin_index, min(asin) AS asin FROM features GROUP BY asin_index)
SELECT item_idx, CAST(rank AS INTEGER) AS rank, own.asin AS item_id, similar_idx, other.asin AS similar_id, similarity
FROM r LEFT JOIN names own ON own.asin_index = item_idx LEFT JOIN names other ON other.asin_index = similar_idx
WHERE rank <= 3
"""

RECOMMENDATION_REACH_SQL = f"""
WITH t AS ({TOP_ITEMS_ALL_USERS_SQL}),
     r AS (SELECT item_idx, count(*) AS reviewers, count(*) FILTER (rank = 1) AS first_place FROM t WHERE rank <= 3 GROUP BY item_idx),
     f AS (SELECT asin_index, min(asin) AS item_id, count(*) AS ratings FROM features GROUP BY asin_index)
SELECT i.id AS item_idx, item_id, coalesce(reviewers, 0) AS reviewers, coalesce(first_place, 0) AS first_place, coalesce(ratings, 0) AS ratings
FROM item_factors i LEFT JOIN r ON r.item_idx = i.id LEFT JOIN f ON f.asin_index = i.id
"""

EXPLAIN_RECOMMENDATIONS_SQL = f"""
WITH t AS ({TOP_ITEMS_SQL}),
     v AS (SELECT id, features, sqrt(list_sum(list_transform(features, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS norm FROM item_factors),
     rated AS (SELECT DISTINCT reviewerID_index, asin_index FROM features),
     s AS (SELECT t.user_idx, t.rank, u.id AS because_idx,
                  round(list_sum(list_transform(list_zip(i.features, u.features), lambda p: CAST(p[1] AS DOUBLE) * CAST(p[2] AS DOUBLE))) / i.norm / u.norm, 6) AS similarity
           FROM t JOIN v i ON i.id = t.item_idx JOIN rated ON rated.reviewerID_index = t.user_idx AND rated.asin_index <> t.item_idx
           JOIN v u ON u.id = rated.asin_index WHERE i.norm > 0 AND u.norm > 0),
     best AS (SELECT *, row_number() OVER (PARTITION BY user_idx, rank ORDER BY similarity DESC, because_idx) AS nth FROM s),
     names AS (SELECT asin_index, min(asin) AS asin FROM features GROUP BY asin_index)
SELECT t.user_idx, t.rank, t.item_idx, own.asin AS item_id, because_idx, why.asin AS because_id, similarity
FROM t LEFT JOIN best ON best.user_idx = t.user_idx AND best.rank = t.rank AND nth = 1
LEFT JOIN names own ON own.asin_index = t.item_idx LEFT JOIN names why ON why.asin_index = because_idx
"""
