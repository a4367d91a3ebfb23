"""The model bundle: an MLlib ALS model saved with its two id dictionaries.

Indices only mean something together with the dictionaries that produced
them, so they are stored side by side::

    <path>/als/               MLlib ALSModel (metadata, userFactors, itemFactors)
    <path>/user_dictionary/   Parquet (reviewerID string, reviewerID_index bigint)
    <path>/item_dictionary/   Parquet (asin string, asin_index bigint)

``from_factors`` turns factor tables kept elsewhere (id, features) into a
loadable MLlib model by writing them in the layout ``ALSModel.load`` reads.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import new_location, path_exists

USER, ITEM = "reviewerID_index", "asin_index"


@dataclass
class ModelBundle:
    model: ALSModel
    user_dictionary: DataFrame | None = None
    item_dictionary: DataFrame | None = None

    @property
    def user_factors(self) -> DataFrame:
        return self.model.userFactors

    @property
    def item_factors(self) -> DataFrame:
        return self.model.itemFactors


def _metadata(spark: SparkSession, rank: int, user_col: str, item_col: str) -> str:
    return json.dumps(
        {
            "class": "org.apache.spark.ml.recommendation.ALSModel",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": "ALSModel_reviewrec",
            "paramMap": {"userCol": user_col, "itemCol": item_col, "coldStartStrategy": "drop"},
            "defaultParamMap": {},
            "rank": rank,
        }
    )


def write_factors(
    spark: SparkSession,
    user_factors: DataFrame,
    item_factors: DataFrame,
    path: str,
    rank: int | None = None,
    user_col: str = USER,
    item_col: str = ITEM,
    mode: str = "errorifexists",
) -> None:
    """Write factor tables (id, features) as an MLlib ALS model at ``path``.

    Without a ``rank`` it is the length of the stored factors.
    """
    if rank is None:
        first = item_factors.select(F.size("features")).first()
        rank = first[0] if first else 1
    def norm(df):
        return df.select(F.col("id").cast("int").alias("id"), F.col("features").cast("array<float>").alias("features"))

    spark.createDataFrame([(_metadata(spark, rank, user_col, item_col),)], "value string").coalesce(1).write.mode(
        mode
    ).text(f"{path}/metadata")
    norm(user_factors).write.mode(mode).parquet(f"{path}/userFactors")
    norm(item_factors).write.mode(mode).parquet(f"{path}/itemFactors")


def from_factors(
    spark: SparkSession,
    user_factors: DataFrame,
    item_factors: DataFrame,
    rank: int | None = None,
    user_col: str = USER,
    item_col: str = ITEM,
    path: str | None = None,
) -> ALSModel:
    """A loadable ALS model over the given factor tables."""
    path = path or new_location(spark, "factors")
    write_factors(spark, user_factors, item_factors, path, rank, user_col, item_col)
    return ALSModel.load(path)


def _free(spark: SparkSession, path: str, overwrite: bool) -> str:
    """The write mode for a bundle's parts; raises if ``path`` is taken and may not be overwritten."""
    if not overwrite and path_exists(spark, path):
        raise FileExistsError(f"{path} exists; pass overwrite=True to replace the model there")
    return "overwrite" if overwrite else "errorifexists"


def save_bundle(
    bundle: ModelBundle,
    path: str,
    overwrite: bool = False,
    user_col: str = USER,
    item_col: str = ITEM,
) -> None:
    """Save model and dictionaries; fails if ``path`` exists unless ``overwrite``."""
    mode = _free(bundle.model.userFactors.sparkSession, path, overwrite)
    writer = bundle.model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(f"{path}/als")
    if bundle.user_dictionary is not None:
        bundle.user_dictionary.write.mode(mode).parquet(f"{path}/user_dictionary")
    if bundle.item_dictionary is not None:
        bundle.item_dictionary.write.mode(mode).parquet(f"{path}/item_dictionary")


def save_factors_bundle(
    spark: SparkSession,
    user_factors: DataFrame,
    item_factors: DataFrame,
    user_dictionary: DataFrame,
    item_dictionary: DataFrame,
    path: str,
    rank: int | None = None,
    overwrite: bool = False,
) -> None:
    """Save factor tables kept outside MLlib together with both dictionaries; fails like ``save_bundle``."""
    mode = _free(spark, path, overwrite)
    write_factors(spark, user_factors, item_factors, f"{path}/als", rank, mode=mode)
    user_dictionary.write.mode(mode).parquet(f"{path}/user_dictionary")
    item_dictionary.write.mode(mode).parquet(f"{path}/item_dictionary")


def load_bundle(spark: SparkSession, path: str) -> ModelBundle:
    """Restore a bundle saved by ``save_bundle`` or ``save_factors_bundle``; fails if a part is missing."""
    for part in ("als", "user_dictionary", "item_dictionary"):
        if not path_exists(spark, f"{path}/{part}"):
            raise FileNotFoundError(f"the model at {path} has no {part}")
    model = ALSModel.load(f"{path}/als")
    users = spark.read.parquet(f"{path}/user_dictionary")
    items = spark.read.parquet(f"{path}/item_dictionary")
    return ModelBundle(model, users, items)
