"""Jobs that build and check the feature store and its id dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..config import ensure_checkpointing, new_location
from ..functions.messages import decode_requests
from ..functions.random import DEFAULT_SEED
from ..operators import classes, dictionary, lookup
from ..operators.columns import cast_features
from ..operators.identity import with_content_id
from ..schema import FEATURE_COLUMNS, RATING_COLUMNS, REVIEW_ID
from ..sources.features import read_documents, read_features, write_documents, write_features
from ..sources.store import Store, read
from ..tables import ROW_ID


def usable_ratings(reviews: DataFrame, keep_nan: bool = True, id_col: str = ROW_ID) -> DataFrame:
    """Reviews with product, reviewer and rating (and, unless ``keep_nan``, a non-NaN rating)."""
    cols = list(RATING_COLUMNS) + ([id_col] if id_col in reviews.columns else [])
    rated = reviews.filter(
        F.col("asin").isNotNull() & F.col("reviewerID").isNotNull() & F.col("overall").isNotNull()
    ).select(*cols)
    return rated if keep_nan else rated.filter(~F.isnan("overall"))


def fit_user_dictionary_on(ratings: DataFrame) -> DataFrame:
    return dictionary.fit_dictionary(ratings, "reviewerID", "user_id", "user_idx")


def fit_item_dictionary_on(ratings: DataFrame) -> DataFrame:
    return dictionary.fit_dictionary(ratings, "asin", "item_id", "item_idx")


def fit_user_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense reviewer indices, most frequent reviewer first."""
    return fit_user_dictionary_on(usable_ratings(tables.read(spark, tables_dir, "reviews")))


def fit_item_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense product indices, most reviewed product first."""
    return fit_item_dictionary_on(usable_ratings(tables.read(spark, tables_dir, "reviews")))


def encode_ratings(ratings: DataFrame, user_dict: DataFrame, item_dict: DataFrame, on_unknown: str = "error") -> DataFrame:
    """Add asin_index and reviewerID_index from the two dictionaries."""
    # Products first, with their hot ids joined map-side; then reviewers with a
    # plain join (splitting it too would compute the product join twice).
    out = dictionary.encode(ratings, "asin", item_dict, "item_id", "item_idx", "asin_index", on_unknown)
    return dictionary.encode(
        out, "reviewerID", user_dict, "user_id", "user_idx", "reviewerID_index", on_unknown, rows_name=None
    )


def encode_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable rating row with its product and reviewer indices."""
    ratings = usable_ratings(tables.read(spark, tables_dir, "reviews"))
    encoded = encode_ratings(ratings, fit_user_dictionary_on(ratings), fit_item_dictionary_on(ratings))
    return encoded.select(*RATING_COLUMNS, "asin_index", "reviewerID_index")


def build_features_from(
    spark: SparkSession, reviews: DataFrame, location: str, seed: int = DEFAULT_SEED, id_col: str = ROW_ID
) -> DataFrame:
    """Ratings to a stored feature table with its dictionaries, under ``location``.

    Dictionaries are fitted on all usable ratings before five-star rows are
    undersampled, so every feature row's ids are encoded.  ``reviews`` needs
    a row-id column ``id_col`` for the seeded undersampling; it is stored as
    the feature rows' review id.  Writes
    ``<location>/features``, ``user_dictionary`` and ``item_dictionary``,
    failing if they exist, and returns the stored features.
    """
    ratings = usable_ratings(reviews, keep_nan=False, id_col=id_col)
    user_dict = fit_user_dictionary_on(ratings)
    item_dict = fit_item_dictionary_on(ratings)
    balanced = classes.balance(ratings, id_col, seed=seed)
    encoded = encode_ratings(cast_features(balanced), user_dict, item_dict).withColumnRenamed(id_col, REVIEW_ID)
    write_features(encoded, Store(f"{location}/features"))
    user_dict.select(
        F.col("user_id").alias("reviewerID"), F.col("user_idx").cast("bigint").alias("reviewerID_index")
    ).write.mode("errorifexists").parquet(f"{location}/user_dictionary")
    item_dict.select(
        F.col("item_id").alias("asin"), F.col("item_idx").cast("bigint").alias("asin_index")
    ).write.mode("errorifexists").parquet(f"{location}/item_dictionary")
    return read_features(spark, Store(f"{location}/features"))


def build_features(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Reviews to encoded, five-star-balanced feature rows in a new feature store."""
    reviews = with_content_id(usable_ratings(tables.read(spark, tables_dir, "reviews", row_id=True)))
    return build_features_from(spark, reviews, new_location(spark, "feature_store"), seed)


def store_feature_documents(
    spark: SparkSession, tables_dir: str, format: str = "json", path: str | None = None, options: dict | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """``build_features`` with the rows kept as documents in a store of any Spark format; returns them read back.

    Fails if the store holds documents already.  The dictionaries are saved
    beside the feature rows, in a new folder.
    """
    location = new_location(spark, "feature_documents")
    store = Store(path or f"{location}/documents", format, options or {})
    reviews = with_content_id(usable_ratings(tables.read(spark, tables_dir, "reviews", row_id=True)))
    write_documents(build_features_from(spark, reviews, location, seed), store)
    return read_documents(spark, store)


def copy_feature_store(spark: SparkSession, tables_dir: str, location: str) -> None:
    """The feature table as a store with dictionaries under ``location``, laid out as ``build_features_from`` does."""
    features = tables.read(spark, tables_dir, "features")
    write_features(features, Store(f"{location}/features"))
    for name, ids, indices in (("user_dictionary", "reviewerID", "reviewerID_index"), ("item_dictionary", "asin", "asin_index")):
        dictionary.dictionary_from_store(features, ids, indices).write.parquet(f"{location}/{name}")


def add_reviews(spark: SparkSession, reviews: DataFrame, location: str, seed: int = DEFAULT_SEED, id_col: str = ROW_ID) -> DataFrame:
    """Encode newly arrived reviews and append them to the feature store under ``location``.

    Ids that the store's dictionaries know keep their index, new ones are
    numbered after the largest; a saved model therefore stays usable.  Of the
    five-star reviews only a share is kept, but all their ids get an index.
    Everything is appended, so nothing that is stored changes: first the new
    ids, then the rows, so that a run that failed before the rows can be
    repeated.  Returns the rows appended.
    """
    ensure_checkpointing(spark)
    ratings = cast_features(usable_ratings(reviews, keep_nan=False, id_col=id_col))
    dictionaries = []
    for name, ids, indices, id_name, idx_name in (
        ("user_dictionary", "reviewerID", "reviewerID_index", "user_id", "user_idx"),
        ("item_dictionary", "asin", "asin_index", "item_id", "item_idx"),
    ):
        known = spark.read.parquet(f"{location}/{name}").withColumnRenamed(indices, idx_name)
        # Computed before anything is appended to what it reads.
        extended = dictionary.extend_dictionary(known, ratings, ids, id_name, idx_name).checkpoint(eager=True)
        extended.filter("new").select(F.col(id_name).alias(ids), F.col(idx_name).alias(indices)).write.mode("append").parquet(f"{location}/{name}")
        dictionaries.append(extended)
    added = encode_ratings(classes.balance(ratings, id_col, majority=5, seed=seed), *dictionaries).withColumnRenamed(id_col, REVIEW_ID)
    added = added.select(*FEATURE_COLUMNS, REVIEW_ID).checkpoint(eager=True)
    stored = read(spark, Store(f"{location}/features")).columns
    write_features(added if REVIEW_ID in stored else added.drop(REVIEW_ID), Store(f"{location}/features"), mode="append")
    return added.select(*FEATURE_COLUMNS)


def add_new_reviews(spark: SparkSession, tables_dir: str, location: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add the batch in ``reviews`` to the feature store at ``location``; returns the rows appended.

    Without a location, a new store is made from the ``features`` table first.
    """
    if location is None:
        location = new_location(spark, "feature_store")
        copy_feature_store(spark, tables_dir, location)
    reviews = with_content_id(usable_ratings(tables.read(spark, tables_dir, "reviews", row_id=True)))
    return add_reviews(spark, reviews, location, seed)


def write_feature_store(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Store the five feature columns in a new store and read them back."""
    store = Store(location or new_location(spark, "feature_store"))
    write_features(tables.read(spark, tables_dir, "features"), store)
    return read_features(spark, store)


def check_feature_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every id with several indices and every index with several ids."""
    features = tables.read(spark, tables_dir, "features")
    items = dictionary.check_dictionary(features, "item", "asin", "asin_index")
    users = dictionary.check_dictionary(features, "user", "reviewerID", "reviewerID_index")
    return items.unionByName(users)


def requested_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reviewer ids decoded from the request log."""
    log = tables.read(spark, tables_dir, "request_log")
    return decode_requests(log.select("value")).select("user_id").filter(F.col("user_id").isNotNull()).distinct()


def resolve_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested reviewer id with its feature-store index, or null."""
    features = tables.read(spark, tables_dir, "features")
    return lookup.resolve_users(requested_users(spark, tables_dir), features)


def features_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product id of every feature row whose index has item factors."""
    features = tables.read(spark, tables_dir, "features")
    items = tables.read(spark, tables_dir, "item_factors").select(F.col("id").alias("asin_index"))
    return lookup.features_for_items(features, items).select("asin_index", "asin")


def decode_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product id of each item of the saved model, through the feature store."""
    features = tables.read(spark, tables_dir, "features")
    items = tables.read(spark, tables_dir, "item_factors").select(F.col("id").alias("item_idx"))
    return lookup.decode_items(items, features)


# SQL (DuckDB, with the tables as views by name) stating exactly what the
# jobs above return; the tests compare the jobs with it.
FIT_USER_DICTIONARY_SQL = """
SELECT reviewerID AS user_id, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, reviewerID) - 1 AS INTEGER) AS user_idx
FROM reviews
WHERE asin IS NOT NULL AND reviewerID IS NOT NULL AND overall IS NOT NULL
GROUP BY reviewerID
"""

FIT_ITEM_DICTIONARY_SQL = """
SELECT asin AS item_id, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, asin) - 1 AS INTEGER) AS item_idx
FROM reviews
WHERE asin IS NOT NULL AND reviewerID IS NOT NULL AND overall IS NOT NULL
GROUP BY asin
"""

ENCODE_IDS_SQL = f"""
WITH r AS (SELECT asin, reviewerID, overall FROM reviews
           WHERE asin IS NOT NULL AND reviewerID IS NOT NULL AND overall IS NOT NULL),
     u AS ({FIT_USER_DICTIONARY_SQL}),
     i AS ({FIT_ITEM_DICTIONARY_SQL})
SELECT r.asin, r.reviewerID, r.overall, i.item_idx AS asin_index, u.user_idx AS reviewerID_index
FROM r JOIN i ON r.asin = i.item_id JOIN u ON r.reviewerID = u.user_id
"""

RESOLVE_USERS_SQL = """
WITH ids AS (
  SELECT DISTINCT json_extract_string(trim(value, ' ' || chr(9) || chr(10) || chr(13)), '$') AS user_id
  FROM request_log
  WHERE json_valid(trim(value, ' ' || chr(9) || chr(10) || chr(13)))
    AND json_type(trim(value, ' ' || chr(9) || chr(10) || chr(13))) = 'VARCHAR'
)
SELECT ids.user_id, (SELECT min(reviewerID_index) FROM features f WHERE f.reviewerID = ids.user_id) AS user_idx
FROM ids
"""

FEATURES_FOR_ITEMS_SQL = """
SELECT asin_index, asin FROM features WHERE asin_index IN (SELECT id FROM item_factors)
"""

DECODE_ITEMS_SQL = """
SELECT i.id AS item_idx, min(f.asin) AS item_id
FROM item_factors i JOIN features f ON f.asin_index = i.id
GROUP BY i.id
"""

CHECK_FEATURE_DICTIONARY_SQL = """
WITH ip AS (SELECT DISTINCT asin, asin_index FROM features),
     up AS (SELECT DISTINCT reviewerID, reviewerID_index FROM features)
SELECT 'item' AS kind, 'id_with_many_indices' AS problem, asin AS value, count(*) AS variants
FROM ip GROUP BY asin HAVING count(*) > 1
UNION ALL
SELECT 'item', 'index_with_many_ids', CAST(asin_index AS VARCHAR), count(*) FROM ip GROUP BY asin_index HAVING count(*) > 1
UNION ALL
SELECT 'user', 'id_with_many_indices', reviewerID, count(*) FROM up GROUP BY reviewerID HAVING count(*) > 1
UNION ALL
SELECT 'user', 'index_with_many_ids', CAST(reviewerID_index AS VARCHAR), count(*) FROM up GROUP BY reviewerID_index HAVING count(*) > 1
"""

WRITE_FEATURE_STORE_SQL = """
SELECT asin, reviewerID, overall, asin_index, reviewerID_index FROM features
"""
