"""Jobs on ratings: class split, balancing, histograms and seeded samples of reviews."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..functions.random import DEFAULT_SEED
from ..operators import classes, sampling, stats
from ..operators.columns import to_ratings
from ..operators.identity import with_content_id
from ..schema import FEATURE_COLUMNS, RATING_COLUMNS, REVIEW_COLUMNS
from ..tables import ROW_ID


def _reviews(spark: SparkSession, tables_dir: str, fields=REVIEW_COLUMNS) -> DataFrame:
    """Reviews with the fields that a job needs, and an id for each row that depends on these only."""
    return with_content_id(tables.read(spark, tables_dir, "reviews", row_id=True).select(*fields, ROW_ID))


def _covered(spark: SparkSession, tables_dir: str, n: int, condition: str = "true") -> DataFrame | None:
    """All reviews that meet the condition, if a sample of n holds them all; no row needs an id then."""
    eligible = tables.read(spark, tables_dir, "reviews").filter(condition)
    return eligible.select(*REVIEW_COLUMNS) if n >= eligible.count() else None


def split_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows tagged 'majority' (five stars) or 'minority'; null ratings dropped."""
    labelled = classes.label_by_class(to_ratings(tables.read(spark, tables_dir, "reviews")))
    return labelled.select("side", *RATING_COLUMNS)


def combine_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two class sides united again, duplicates kept."""
    major, minor = classes.split_by_class(to_ratings(tables.read(spark, tables_dir, "reviews")))
    return classes.combine(major, minor)


def imbalance_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """majority_rows, minority_rows and ratio = floor(majority/minority) + 1."""
    return classes.class_counts(tables.read(spark, tables_dir, "reviews"))


def balance_ratings(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every minority rating plus about one in ``ratio`` five-star ratings."""
    return classes.balance(_reviews(spark, tables_dir, RATING_COLUMNS), ROW_ID, seed=seed).select(*RATING_COLUMNS)


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per rating value and each value's share."""
    return stats.rating_distribution(tables.read(spark, tables_dir, "reviews"))


def balance_report(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Counts per rating value before and after five-star undersampling."""
    rated = _reviews(spark, tables_dir, RATING_COLUMNS).filter(F.col("overall").isNotNull())
    after = classes.balance(rated, ROW_ID, seed=seed)
    return stats.balance_report(rated, after)


def sample_n(spark: SparkSession, tables_dir: str, n: int = 10_000_000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly min(n, rows) reviews, uniformly, reproducible for a seed."""
    if (whole := _covered(spark, tables_dir, n)) is not None:
        return whole
    return sampling.sample_n(_reviews(spark, tables_dir), n, ROW_ID, seed).select(*REVIEW_COLUMNS)


def sample_n_small(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly 1,000 reviews, uniformly, for a quick look at the store."""
    return sample_n(spark, tables_dir, n=1_000)


def stratified_sample_small(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly 1,000 reviews in which every product keeps its share."""
    return stratified_sample(spark, tables_dir, n=1_000)


def approx_sample_n(spark: SparkSession, tables_dir: str, n: int = 1_000, seed: int = DEFAULT_SEED) -> DataFrame:
    """About n reviews in one pass (Bernoulli with p = min(1, n/rows))."""
    return sampling.approx_sample_n(_reviews(spark, tables_dir), n, ROW_ID, seed).select(*REVIEW_COLUMNS)


def sample_fraction(spark: SparkSession, tables_dir: str, fraction: float = 0.3, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each review kept independently with probability ``fraction``."""
    return sampling.sample_fraction(_reviews(spark, tables_dir), fraction, ROW_ID, seed).select(*REVIEW_COLUMNS)


def stratum_quotas(spark: SparkSession, tables_dir: str, n: int = 1_000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per product: rows, base and quota of a fixed-size stratified sample."""
    df = tables.read(spark, tables_dir, "reviews").select("asin")
    return sampling.stratum_quotas(df, "asin", n, seed)


def stratified_sample(spark: SparkSession, tables_dir: str, n: int = 10_000_000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly min(n, rows) reviews with exact per-product quotas."""
    if (whole := _covered(spark, tables_dir, n, "asin is not null")) is not None:
        return whole
    return sampling.stratified_sample(_reviews(spark, tables_dir), "asin", n, ROW_ID, seed).select(*REVIEW_COLUMNS)


def approx_stratified_sample(spark: SparkSession, tables_dir: str, n: int = 1_000, seed: int = DEFAULT_SEED) -> DataFrame:
    """About n reviews with a product id, every product sampled at the same rate."""
    return sampling.approx_stratified_sample(_reviews(spark, tables_dir), "asin", n, ROW_ID, seed).select(*REVIEW_COLUMNS)


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_content_id(tables.read(spark, tables_dir, "features", row_id=True).select(*FEATURE_COLUMNS, ROW_ID))


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every feature row tagged 'train' (about 80%) or 'test', by row."""
    return sampling.split(_features(spark, tables_dir), ROW_ID, (0.8, 0.2), seed).select("side", *FEATURE_COLUMNS)


def spread_rows(spark: SparkSession, tables_dir: str, partitions: int = 100) -> DataFrame:
    """Feature rows spread round-robin over ``partitions`` and persisted."""
    df = tables.read(spark, tables_dir, "features").select(*FEATURE_COLUMNS)
    return sampling.spread_rows(df, partitions, StorageLevel.MEMORY_AND_DISK)


# SQL (DuckDB, with the tables as views by name) stating exactly what the
# jobs above return; the tests compare the jobs with it.
SPLIT_BY_CLASS_SQL = """
SELECT CASE WHEN overall = 5.0 THEN 'majority' ELSE 'minority' END AS side, asin, reviewerID, overall
FROM reviews WHERE overall IS NOT NULL
"""

COMBINE_CLASSES_SQL = "SELECT asin, reviewerID, overall FROM reviews WHERE overall IS NOT NULL"

IMBALANCE_RATIO_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE overall = 5.0) AS majority_rows,
                  count(*) FILTER (WHERE overall IS NOT NULL AND (overall <> 5.0 OR isnan(overall))) AS minority_rows
           FROM reviews)
SELECT majority_rows, minority_rows,
       CASE WHEN minority_rows = 0 THEN 1 ELSE majority_rows // minority_rows + 1 END AS ratio
FROM c
"""

RATING_DISTRIBUTION_SQL = """
SELECT overall, count(*) AS count, count(*) / (SELECT count(*) FROM reviews) AS share
FROM reviews GROUP BY overall
"""
