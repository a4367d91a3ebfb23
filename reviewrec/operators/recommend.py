"""Recommendations for tables of reviewer ids.

``recommend`` answers "which k products should each of these reviewers
see, and how strong is each match?".  It resolves each id to its index in
the feature store, classifies it (``ok``, ``unknown_user`` when the store
has no row for it, ``cold_user`` when the model has no factors for it),
takes the top k of the model for the ``ok`` users only, and decodes the
products back to ids.  Only ``ok`` users reach the top-k step, and the
ranked rows are joined back to the requested ids, so repeated requests for
one user cost one top-k computation.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ensure_checkpointing
from ..functions.scores import match_percent
from ..sources.models import ModelBundle, from_factors
from .dictionary import dictionary_from_store, index_to_id
from .factors import top_k

OK, UNKNOWN, COLD = "ok", "unknown_user", "cold_user"
RESULT_COLUMNS = ("user_id", "status", "rank", "item_id", "score", "match_pct")


def candidate_items(item_factors: DataFrame, features: DataFrame) -> DataFrame:
    """Item factor rows whose index has a feature row (so the item can be decoded)."""
    known = features.select(F.col("asin_index").cast("bigint").alias("id")).distinct()
    return item_factors.join(known, "id", "left_semi")


def user_table(features: DataFrame, user_factors: DataFrame, user_col: str = "user_id") -> DataFrame:
    """(user id, user_idx, _trained): each stored reviewer's index and whether the model has factors for it."""
    table = dictionary_from_store(features, "reviewerID", "reviewerID_index").select(
        F.col("reviewerID").alias(user_col), F.col("reviewerID_index").cast("bigint").alias("user_idx")
    )
    trained = user_factors.select(F.col("id").cast("bigint").alias("user_idx"), F.lit(True).alias("_trained"))
    return table.join(trained, "user_idx", "left")


def _with_status(ids: DataFrame, users: DataFrame, user_col: str) -> DataFrame:
    resolved = ids.join(users, user_col, "left")
    status = (
        F.when(F.col("user_idx").isNull(), F.lit(UNKNOWN))
        .when(F.col("_trained").isNull(), F.lit(COLD))
        .otherwise(F.lit(OK))
    )
    return resolved.withColumn("status", status).drop("_trained")


def classify_users(users: DataFrame, features: DataFrame, user_factors: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Add user_idx and status (ok, unknown_user, cold_user) to a table of distinct ids."""
    return _with_status(users, user_table(features, user_factors, user_col), user_col)


class Recommender:
    """Lookup tables and model for answering recommendation requests.

    The reviewer table (id, index, trained flag), the product names and the
    model are prepared once and persisted, so a stream of request batches
    reuses them instead of rescanning the feature store per batch.

    ``features`` names reviewers and products.  With ``products`` (asin,
    asin_index) given, it need only name reviewers, so a saved model's two
    dictionaries do as well (see ``from_bundle``).
    """

    def __init__(
        self,
        features: DataFrame,
        user_factors: DataFrame,
        item_factors: DataFrame,
        k: int = 3,
        model: ALSModel | None = None,
        scale: float = 10.0,
        persist: bool = False,
        products: DataFrame | None = None,
    ):
        spark = features.sparkSession
        products = features if products is None else products
        self.k, self.scale = k, scale
        self.users = user_table(features, user_factors)
        self.names = index_to_id(products, "asin", "asin_index").select(
            F.col("asin_index").cast("bigint").alias("item_idx"), F.col("asin").alias("item_id")
        )
        candidates = candidate_items(item_factors, products)
        self.items = candidates.join(self.names.withColumnRenamed("item_idx", "id"), "id")
        if persist:
            self.users = self.users.persist()
            self.items = self.items.persist()
        self.model = model or from_factors(spark, user_factors, candidates)

    @classmethod
    def from_bundle(cls, bundle: ModelBundle, k: int = 3, scale: float = 10.0, persist: bool = False) -> Recommender:
        """A recommender that reads nothing but a saved model and its dictionaries.

        The saved factors are used in place, unless some belong to products
        that the dictionary can't name and that must not be recommended.
        """
        items = bundle.item_factors
        unnamed = items.join(bundle.item_dictionary.select(F.col("asin_index").alias("id")), "id", "left_anti")
        model = bundle.model if unnamed.isEmpty() else None
        return cls(bundle.user_dictionary, bundle.user_factors, items, k, model, scale, persist, bundle.item_dictionary)

    def release(self) -> None:
        """Drop the persisted lookup tables."""
        self.users.unpersist()
        self.items.unpersist()

    def classify(self, ids: DataFrame, user_col: str = "user_id") -> DataFrame:
        """Add user_idx and status to a table of distinct ids."""
        return _with_status(ids, self.users.withColumnRenamed("user_id", user_col), user_col)

    def recommend(self, users: DataFrame, user_col: str = "user_id") -> DataFrame:
        """(user_id, status, rank, item_id, score, match_pct) for each distinct id.

        ``ok`` users get up to k rows, best first (ties to the smaller item
        index); other statuses get one row with null results.  Products
        already rated stay eligible.
        """
        ids = users.select(user_col).filter(F.col(user_col).isNotNull()).distinct()
        # Read by the search, for its answers and for the reviewers who get none.
        ensure_checkpointing(users.sparkSession)
        classified = self.classify(ids, user_col).checkpoint(eager=True)
        ok_users = classified.filter(F.col("status") == OK).select(user_col, "user_idx")
        model_users = ok_users.select(F.col("user_idx").alias(self.model.getUserCol()))
        ranked = top_k(self.model, model_users, self.k, user_col=self.model.getUserCol(), items=self.items)
        answered = ok_users.join(ranked, "user_idx", "inner").select(
            user_col,
            F.lit(OK).alias("status"),
            "rank",
            "item_id",
            F.col("score").cast("float").alias("score"),
            match_percent(F.col("score"), self.scale).alias("match_pct"),
        )
        others = classified.filter(F.col("status") != OK).select(
            user_col,
            "status",
            F.lit(None).cast("int").alias("rank"),
            F.lit(None).cast("string").alias("item_id"),
            F.lit(None).cast("float").alias("score"),
            F.lit(None).cast("double").alias("match_pct"),
        )
        return answered.unionByName(others)


def recommend(
    users: DataFrame,
    features: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    k: int = 3,
    model: ALSModel | None = None,
    scale: float = 10.0,
    user_col: str = "user_id",
) -> DataFrame:
    """Top-k recommendations with status for a table of reviewer ids (see ``Recommender``)."""
    return Recommender(features, user_factors, item_factors, k, model, scale).recommend(users, user_col)


def as_lists(recs: DataFrame, user_col: str = "user_id") -> DataFrame:
    """One row per user: status and best-first score and product lists (empty unless ok)."""
    entry = F.when(F.col("rank").isNotNull(), F.struct("rank", F.col("score").cast("double").alias("score"), "item_id"))
    grouped = recs.groupBy(user_col).agg(
        F.first("status").alias("status"), F.sort_array(F.collect_list(entry)).alias("_l")
    )
    return grouped.select(
        user_col,
        "status",
        F.col("_l.score").alias("scores"),
        F.col("_l.item_id").alias("asin_list"),
    )
