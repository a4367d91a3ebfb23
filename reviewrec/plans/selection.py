"""Jobs that choose a model's settings and judge what it recommends, on rows that it hasn't seen."""

from __future__ import annotations

from itertools import product

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import new_location
from ..functions.random import DEFAULT_SEED
from ..operators import factors, sampling
from ..sources import models
from ..tables import ROW_ID
from .model import stored_features, store_dictionaries

RANKS = (5, 10)
REGS = (0.05, 0.1, 0.5)


def _error(rows: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> tuple[int, float | None]:
    """How many rows the factors can score, and the root mean squared error over these."""
    scored = factors.rmse(factors.predict(rows, user_factors, item_factors, cold_start="drop")).first()
    return scored["scored_rows"], scored["rmse"]


def tune(
    features: DataFrame, path: str, id_col: str = ROW_ID, ranks=RANKS, regs=REGS, max_iter: int = 30,
    seed: int = DEFAULT_SEED, num_blocks: int = factors.NUM_BLOCKS,
) -> DataFrame:
    """Choose the best rank and regularisation for ``features``, and save a model trained with them at ``path``.

    A fifth of the rows is put aside for the test.  Each pair is trained on
    four fifths of the others and judged by its error on the last fifth of
    these, so the choice never looks at a test row.  The best pair (with equal
    errors the smaller rank, then the stronger regularisation) is trained again
    on all but the test rows.

    Returns one row per pair: rank, reg, scored_rows, check_rmse, chosen and,
    for the chosen one, test_rmse by the saved model.  An error over no rows is
    null.  Without training rows no model is saved.
    """
    spark = features.sparkSession
    sides = sampling.split(features, id_col, (0.8, 0.2), seed)
    sides = sampling.split(sides, id_col, (0.8, 0.2), seed, ("fit", "check"), "part", purpose="tune").persist(StorageLevel.MEMORY_AND_DISK)
    train, test = sides.filter("side = 'train'"), sides.filter("side = 'test'")
    fit, check = train.filter("part = 'fit'"), train.filter("part = 'check'")

    settings = {"max_iter": max_iter, "seed": seed, "num_blocks": num_blocks}
    grid, found = list(product(ranks, regs)), {}
    trainable = not fit.isEmpty()
    for rank, reg in grid:
        found[rank, reg] = (0, None)
        if trainable:
            fitted = factors.train(fit, rank=rank, reg=reg, **settings)
            found[rank, reg] = _error(check, fitted.userFactors, fitted.itemFactors)
    best = min(grid, key=lambda pair: (found[pair][1] is None, found[pair][1] or 0.0, pair[0], -pair[1]))

    test_rmse = None
    if not train.isEmpty():
        fitted = factors.train(train, rank=best[0], reg=best[1], **settings)
        models.save_bundle(models.ModelBundle(fitted, *store_dictionaries(features)), path)
        saved = models.load_bundle(spark, path)
        test_rmse = _error(test, saved.user_factors, saved.item_factors)[1]
    sides.unpersist()
    rows = [(*pair, *found[pair], pair == best, test_rmse if pair == best else None) for pair in grid]
    return spark.createDataFrame(rows, "rank int, reg double, scored_rows bigint, check_rmse double, chosen boolean, test_rmse double")


def tune_model(spark: SparkSession, tables_dir: str, path: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Search a grid of ranks and regularisations on the feature store, and save the best model."""
    return tune(stored_features(spark, tables_dir, row_id=True), path or new_location(spark, "model"), seed=seed)


def hit_rates(train: DataFrame, test: DataFrame, recommended: DataFrame, k: int = 3) -> DataFrame:
    """How many reviewers find a product of their test rows in a list of ``k``, by method.

    ``recommended`` (user_idx, item_idx) holds the lists of method 'model'; for
    'most_reviewed' everyone gets the products with the most train rows, ties
    to the smaller index.  Both judge the reviewers with train and test rows.
    """
    user, item = F.col(factors.USER).cast("bigint").alias("user_idx"), F.col(factors.ITEM).cast("bigint").alias("item_idx")
    wanted = test.select(user, item).distinct().join(train.select(user).distinct(), "user_idx", "left_semi")
    popular = train.groupBy(item).agg(F.count("*").alias("rows")).orderBy(F.col("rows").desc(), "item_idx").limit(k).select("item_idx", F.lit(True).alias("popular"))
    listed = recommended.select("user_idx", "item_idx", F.lit(True).alias("listed")).distinct()
    per_user = wanted.join(F.broadcast(popular), "item_idx", "left").join(listed, ["user_idx", "item_idx"], "left").groupBy("user_idx").agg(
        F.max(F.coalesce("listed", F.lit(False))).alias("model"), F.max(F.coalesce("popular", F.lit(False))).alias("most_reviewed")
    )
    counts = per_user.agg(F.count("*").alias("reviewers"), F.count_if("model").alias("model"), F.count_if("most_reviewed").alias("most_reviewed"))
    both = F.array(*(F.struct(F.lit(name).alias("method"), F.col(name).alias("hits")) for name in ("model", "most_reviewed")))
    return counts.select("reviewers", F.inline(both)).select(
        "method", "reviewers", "hits", F.when(F.col("reviewers") > 0, F.col("hits") / F.col("reviewers")).alias("hit_rate")
    )


def top_three_hit_rate(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """How often three recommendations hold a product that the reviewer rated in the test rows, against the bestsellers."""
    sides = sampling.split(stored_features(spark, tables_dir, row_id=True), ROW_ID, (0.8, 0.2), seed).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = sides.filter("side = 'train'"), sides.filter("side = 'test'")
    recommended = spark.createDataFrame([], "user_idx bigint, item_idx bigint")
    if not train.isEmpty():
        judged = test.select(factors.USER).distinct().join(train.select(factors.USER).distinct(), factors.USER, "left_semi")
        recommended = factors.top_k(factors.train(train, seed=seed), judged, 3)
    report = hit_rates(train, test, recommended)
    # Two rows: compute them now so that the split can be released.
    rows = report.collect()
    sides.unpersist()
    return spark.createDataFrame(rows, report.schema)
