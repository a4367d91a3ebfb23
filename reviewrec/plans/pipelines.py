"""The end-to-end job: raw review lines to recommendations for sampled reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import new_location
from ..functions.random import DEFAULT_SEED
from ..operators.identity import with_content_id
from ..operators.recommend import Recommender
from ..schema import REVIEW_ID
from ..sources.models import load_bundle
from ..sources.store import Store
from .features import build_features_from
from .model import evaluate_split
from .reviews import DEFAULT_SAMPLE, ingest_lines, review_lines, sample_store


def reviews_to_recommendations(
    spark: SparkSession, tables_dir: str, n: int = DEFAULT_SAMPLE, seed: int = DEFAULT_SEED, k: int = 3
) -> DataFrame:
    """Raw lines -> review store -> sample -> features -> model -> top-k for every sampled reviewer.

    Every intermediate is written under one new location: the review store,
    the gzip Parquet sample, the feature store with its dictionaries, and
    the model bundle.  Returns recommend-style rows (user_id, status, rank,
    item_id, score, match_pct).
    """
    root = new_location(spark, "pipeline")
    store = Store(f"{root}/reviews")
    ingest_lines(spark, with_content_id(review_lines(spark, tables_dir)), store)
    sample = sample_store(spark, store, f"{root}/sample", n, seed)
    sampled = spark.read.parquet(f"{root}/sample")
    build_features_from(spark, sampled, f"{root}/features", seed, id_col=REVIEW_ID)
    features = spark.read.parquet(f"{root}/features/features")
    users = spark.read.parquet(f"{root}/features/user_dictionary")
    items = spark.read.parquet(f"{root}/features/item_dictionary")
    evaluate_split(spark, features, f"{root}/model", users, items, seed, id_col=REVIEW_ID).collect()
    bundle = load_bundle(spark, f"{root}/model")
    stored = spark.read.parquet(f"{root}/features/features")
    recommender = Recommender(stored, bundle.user_factors, bundle.item_factors, k, model=bundle.model)
    reviewers = sample.select(F.col("reviewerID").alias("user_id")).filter(F.col("user_id").isNotNull())
    return recommender.recommend(reviewers)
