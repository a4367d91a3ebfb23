"""Jobs on the review store and the raw review feed: parse, store, project, sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import tables
from ..config import new_location
from ..functions.random import DEFAULT_SEED
from ..operators import columns
from ..operators.identity import with_content_id
from ..operators.sampling import sample_n as draw_n
from ..schema import RATING_COLUMNS, REVIEW_COLUMNS, REVIEW_ID
from ..sources import landings
from ..sources import reviews as src
from ..sources.store import Store
from ..sources.store import read as read_store
from ..tables import ROW_ID

DEFAULT_SAMPLE = 10_000_000
LINE_KEYS = ("file_name", "line_no")


def reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review store table as stored."""
    return tables.read(spark, tables_dir, "reviews")


def review_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven review fields in the store's fixed order."""
    return columns.review_columns(reviews(spark, tables_dir))


def require_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(asin, reviewerID, overall) of reviews that have all three."""
    return columns.require_fields(reviews(spark, tables_dir))


def read_reviews_with_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews with a product id; the null test is pushed into the scan."""
    return columns.with_item(columns.review_columns(reviews(spark, tables_dir)))


def rename_style_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """style becomes _style; map key 'style name' becomes 'style_name'."""
    renamed = columns.rename_style_fields(reviews(spark, tables_dir))
    return renamed.select(*("_style" if c == "style" else c for c in REVIEW_COLUMNS))


def to_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating triple of every review, nulls and NaN included."""
    return columns.to_ratings(reviews(spark, tables_dir))


def cast_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings truncated to int; null where no int exists."""
    return columns.cast_features(columns.to_ratings(reviews(spark, tables_dir)))


def write_review_store(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Store every review with all eleven fields in a new store and read it back."""
    store = Store(location or new_location(spark, "review_store"))
    source = tables.read(spark, tables_dir, "reviews", row_id=True).withColumnRenamed(ROW_ID, REVIEW_ID)
    src.write_reviews(source, store)
    return src.read_reviews(spark, store)


def write_sample(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Write every review's rating triple as a gzip Parquet sample at ``location``; read it back.

    Whatever sample was there before is replaced.
    """
    path = location or new_location(spark, "sample")
    src.write_sample(columns.to_ratings(reviews(spark, tables_dir)), path)
    return src.read_sample(spark, path)


def read_sample(spark: SparkSession, location: str) -> DataFrame:
    """A stored rating sample: every part file of its folder."""
    return src.read_sample(spark, location).select(*RATING_COLUMNS)


def review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The captured feed, with each captured line's position as ``_row_id``."""
    return tables.read(spark, tables_dir, "review_lines", row_id=True)


def parse_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed reviews, with file name and line number, from the raw feed."""
    return src.parse_reviews(review_lines(spark, tables_dir), keep=LINE_KEYS)


def parse_reviews_lenient_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As parse_reviews, reading quoted votes such as "1,234" as ints."""
    return src.parse_reviews(review_lines(spark, tables_dir), lenient_vote=True, keep=LINE_KEYS)


def ingest_lines(spark: SparkSession, lines: DataFrame, store: Store, id_col: str = ROW_ID) -> DataFrame:
    """Parse lines, write every surviving review to ``store`` (failing if it exists), read it back.

    Each stored review keeps its line's identity (``id_col``) as its review id.
    """
    parsed = src.parse_reviews(lines, keep=(id_col,)).withColumnRenamed(id_col, REVIEW_ID)
    src.write_reviews(parsed, store)
    return src.read_reviews(spark, store)


def ingest_reviews(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Raw lines to a new review store; returns the stored reviews."""
    store = Store(location or new_location(spark, "review_store"))
    return ingest_lines(spark, review_lines(spark, tables_dir), store)


def sample_store(
    spark: SparkSession, store: Store, out: str, n: int = DEFAULT_SAMPLE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Exactly min(n, eligible) ratings of stored reviews with a product id, as gzip Parquet.

    The asin filter reaches the store's scan; rows are identified by their
    review id or else by their content, so the draw does not depend on how the
    store is laid out.
    """
    stored = read_store(spark, store)
    if REVIEW_ID not in stored.columns:
        placed = columns.with_item(tables.with_file_row_id(stored)).select(*RATING_COLUMNS, ROW_ID)
        stored = with_content_id(placed).withColumnRenamed(ROW_ID, REVIEW_ID)
    eligible = columns.with_item(stored)
    chosen = draw_n(eligible, n, REVIEW_ID, seed).select(*RATING_COLUMNS, REVIEW_ID)
    src.write_sample(chosen, out)
    return src.read_sample(spark, out).select(*RATING_COLUMNS)


def sample_review_store(
    spark: SparkSession, tables_dir: str, n: int = DEFAULT_SAMPLE, seed: int = DEFAULT_SEED, location: str | None = None
) -> DataFrame:
    """A fixed-size uniform sample of the review store's ratings, written as gzip Parquet."""
    store = Store(tables.path_of(tables_dir, "reviews"))
    return sample_store(spark, store, location or new_location(spark, "sample"), n, seed)


def ingest_and_sample(
    spark: SparkSession, tables_dir: str, n: int = DEFAULT_SAMPLE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Raw lines to a new review store and a fixed-size gzip Parquet rating sample."""
    store = Store(new_location(spark, "review_store"))
    ingest_lines(spark, with_content_id(review_lines(spark, tables_dir)), store)
    return sample_store(spark, store, new_location(spark, "sample"), n, seed)


def load_landed_files(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Load the review files that have landed since the last run into the store at ``path``; returns the ledger."""
    return landings.load_landings(tables.read(spark, tables_dir, "landed_lines"), path or new_location(spark, "landed-reviews"))


def live_product_ratings(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Load what has landed into the store at ``path``, and return every product's reviews and mean rating up to now."""
    path = path or new_location(spark, "landed-reviews")
    landings.load_landings(tables.read(spark, tables_dir, "landed_lines"), path)
    return landings.read_product_ratings(spark, path)


def current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reviewer's latest rating of each product."""
    return columns.latest_ratings(reviews(spark, tables_dir))


# SQL (DuckDB, with the tables as views by name) stating exactly what the
# jobs above return; the tests compare the jobs with it.
_REVIEW_FIELDS = "asin, reviewerID, reviewerName, reviewText, summary, overall, unixReviewTime, verified, vote, image, style"

REVIEW_COLUMNS_SQL = f"SELECT {_REVIEW_FIELDS} FROM reviews"

WRITE_REVIEW_STORE_SQL = REVIEW_COLUMNS_SQL

READ_REVIEWS_WITH_ITEM_SQL = f"SELECT {_REVIEW_FIELDS} FROM reviews WHERE asin IS NOT NULL"

REQUIRE_FIELDS_SQL = """
SELECT asin, reviewerID, overall FROM reviews
WHERE asin IS NOT NULL AND reviewerID IS NOT NULL AND overall IS NOT NULL
"""

TO_RATINGS_SQL = "SELECT asin, reviewerID, overall FROM reviews"

WRITE_SAMPLE_SQL = TO_RATINGS_SQL

CAST_FEATURES_SQL = """
SELECT asin, reviewerID,
       CASE WHEN isnan(overall) OR overall >= 2147483648 OR overall <= -2147483649 THEN NULL
            ELSE CAST(trunc(overall) AS INTEGER) END AS overall
FROM reviews
"""

RENAME_STYLE_FIELDS_SQL = """
SELECT asin, reviewerID, reviewerName, reviewText, summary, overall, unixReviewTime, verified, vote, image,
       CASE WHEN style IS NULL THEN NULL ELSE map_from_entries(list_transform(map_entries(style),
            lambda e: {'key': CASE WHEN e.key = 'style name' THEN 'style_name' ELSE e.key END, 'value': e.value})) END AS _style
FROM reviews
"""

CURRENT_RATINGS_SQL = """
WITH r AS (SELECT asin, reviewerID, overall,
                  CASE WHEN unixReviewTime >= 100000000000 THEN unixReviewTime // 1000 ELSE unixReviewTime END AS unixReviewTime
           FROM reviews WHERE asin IS NOT NULL AND reviewerID IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall)),
     n AS (SELECT *, row_number() OVER (PARTITION BY asin, reviewerID ORDER BY unixReviewTime DESC NULLS LAST, overall DESC) AS nth,
                  min(overall) OVER (PARTITION BY asin, reviewerID) <> max(overall) OVER (PARTITION BY asin, reviewerID) AS changed FROM r)
SELECT asin, reviewerID, overall, unixReviewTime, changed FROM n WHERE nth = 1
"""
