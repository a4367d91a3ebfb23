"""Matrix factorisation: training with MLlib, scoring, error and top-k.

Training is MLlib's alternating least squares (explicit feedback, no bias
terms), always seeded.  Scoring a table of (user, item) rows joins the two
factor tables and takes the dot product in double precision; the joins split
off hot users and items (one product can hold a large share of ratings) so
no task receives all of their rows.  Top-k searches for each user's best
items without scoring every pair (see ``search``).
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ensure_checkpointing
from ..functions.scores import dot
from .joins import hot_keys, split_join
from .search import best_items

USER, ITEM, RATING = "reviewerID_index", "asin_index", "overall"
# User and item blocks of a training run.  The factors depend on it, so it is
# the same on every cluster; a block should hold at most a few million ratings.
NUM_BLOCKS = 10


def train(
    ratings: DataFrame,
    rank: int = 5,
    max_iter: int = 30,
    reg: float = 0.5,
    nonnegative: bool = True,
    seed: int = 42,
    user_col: str = USER,
    item_col: str = ITEM,
    rating_col: str = RATING,
    cold_start: str = "drop",
    checkpoint_interval: int = 10,
    num_blocks: int = NUM_BLOCKS,
) -> ALSModel:
    """Fit explicit-feedback ALS; indices must fit in 32 bits.

    Repeated (user, item) ratings are all kept.  The lineage of the
    iterations is cut every ``checkpoint_interval`` steps in the shared
    checkpoint folder, so a lost executor does not replay all iterations
    (and thirty iterations do not overflow the task stack).  The ratings are
    split into ``num_blocks`` user and item blocks; raise it with the data, to
    about one block per million ratings.  The same ratings, seed and
    ``num_blocks`` give the same factors on any cluster.
    """
    spark = ratings.sparkSession
    ensure_checkpointing(spark)
    data = ratings.select(
        F.col(user_col).cast("int").alias(user_col),
        F.col(item_col).cast("int").alias(item_col),
        F.col(rating_col).cast("float").alias(rating_col),
    )
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        nonnegative=nonnegative,
        implicitPrefs=False,
        userCol=user_col,
        itemCol=item_col,
        ratingCol=rating_col,
        coldStartStrategy=cold_start,
        seed=seed,
        checkpointInterval=checkpoint_interval,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
    )
    return als.fit(data)


def factor_rows(model: ALSModel) -> DataFrame:
    """Both factor tables as (side, id bigint, features)."""
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("bigint").alias("id"), "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), F.col("id").cast("bigint").alias("id"), "features")
    return users.unionByName(items)


def predict(
    rows: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    cold_start: str = "nan",
    user_col: str = USER,
    item_col: str = ITEM,
    out_col: str = "prediction",
) -> DataFrame:
    """Score each row with the dot product of its user's and item's factors.

    ``cold_start='nan'`` keeps rows lacking a factor with a NaN prediction;
    ``'drop'`` removes them.  Predictions are float and are not clipped.
    """
    how = "left" if cold_start == "nan" else "inner"
    uf = user_factors.select(F.col("id").cast(rows.schema[user_col].dataType).alias(user_col), F.col("features").alias("_uf"))
    itf = item_factors.select(F.col("id").cast(rows.schema[item_col].dataType).alias(item_col), F.col("features").alias("_if"))
    # Products are the heavily skewed key: split them first (each branch scans
    # ``rows`` once), then join users, whose skew AQE's skew-join handling splits.
    scored = split_join(rows, itf, item_col, how, hot_keys(rows, item_col))
    scored = scored.join(uf, user_col, how)
    score = dot(F.col("_uf"), F.col("_if")).cast("float")
    pred = F.when(F.col("_uf").isNull() | F.col("_if").isNull(), F.lit(float("nan")).cast("float")).otherwise(score)
    return scored.withColumn(out_col, pred).select(*rows.columns, out_col)


def rmse(predictions: DataFrame, label_col: str = RATING, prediction_col: str = "prediction") -> DataFrame:
    """One row: scored_rows and rmse over rows with a non-NaN prediction."""
    p = F.col(prediction_col).cast("double")
    ok = predictions.filter(~F.isnan(p) & p.isNotNull())
    return ok.agg(
        F.count("*").alias("scored_rows"),
        F.sqrt(F.avg(F.pow(F.col(label_col).cast("double") - p, 2))).alias("rmse"),
    )


def top_k(model: ALSModel, users: DataFrame, k: int, user_col: str = USER, items: DataFrame | None = None) -> DataFrame:
    """The k best items per user as rows (user_idx, rank, item_idx, score, ...).

    Users without factors give no row; repeated users collapse.  Scores are
    the double-precision dot product rounded to float once; ties go to the
    smaller item index.

    ``items`` (id, features, extra columns) may replace the model's item
    factors, so that extra item columns (such as the product id) come along.
    """
    item_table = (model.itemFactors if items is None else items).withColumn("item_idx", F.col("id").cast("bigint"))
    asked = users.select(F.col(user_col).cast("bigint").alias("user_idx")).distinct()
    factors = model.userFactors.select(F.col("id").cast("bigint").alias("user_idx"), "features")
    best = best_items(factors.join(asked, "user_idx", "left_semi"), item_table.select("item_idx", "features"), k)
    best = best.select("user_idx", "rank", "item_idx", F.col("score").cast("float").alias("score"))
    extras = [c for c in item_table.columns if c not in ("id", "item_idx", "features")]
    if not extras:
        return best
    # Popular items are joined map-side; finding them reads the answer once more.
    best = best.checkpoint(eager=True)
    return split_join(best, item_table.select("item_idx", *extras), "item_idx", "inner", hot_keys(best, "item_idx"))


def unzip(recs: DataFrame) -> DataFrame:
    """Ranked rows to one row per user with parallel item and score arrays."""
    grouped = recs.groupBy("user_idx").agg(F.sort_array(F.collect_list(F.struct("rank", "item_idx", "score"))).alias("_l"))
    return grouped.select(
        "user_idx",
        F.col("_l.item_idx").alias("item_idxs"),
        F.col("_l.score").alias("scores"),
    )
