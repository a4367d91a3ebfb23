"""Column names and schemas shared across the library."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven review fields, in the store's fixed order.
REVIEW_COLUMNS = (
    "asin",
    "reviewerID",
    "reviewerName",
    "reviewText",
    "summary",
    "overall",
    "unixReviewTime",
    "verified",
    "vote",
    "image",
    "style",
)

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("reviewerID", T.StringType()),
        T.StructField("reviewerName", T.StringType()),
        T.StructField("reviewText", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("unixReviewTime", T.LongType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("vote", T.IntegerType()),
        T.StructField("image", T.StringType()),
        T.StructField("style", T.MapType(T.StringType(), T.StringType(), True)),
    ]
)

RATING_COLUMNS = ("asin", "reviewerID", "overall")

# A stable identity for a stored review (its source line, or its row in the
# table it came from).  Stores carry it beside the review fields so that
# seeded draws over stored rows are reproducible run after run.
REVIEW_ID = "review_id"

FEATURE_COLUMNS = ("asin", "reviewerID", "overall", "asin_index", "reviewerID_index")

# Column names used by the model side: the two index columns of ratings.
ITEM_ID, USER_ID = "asin", "reviewerID"
ITEM_IDX, USER_IDX = "asin_index", "reviewerID_index"
RATING = "overall"

FACTOR_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("features", T.ArrayType(T.FloatType())),
    ]
)

REQUEST_LOG_SCHEMA = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

REVIEW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)
