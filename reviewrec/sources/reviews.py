"""Raw review lines: reading, strict parsing and the review/sample stores.

Parsing follows the declared 11-field schema and drops malformed lines, like
Spark's ``DROPMALFORMED`` mode, but decides validity on all eleven fields
every time.  (With ``DROPMALFORMED`` a line's fate depends on which columns
a query reads, because pruned fields are never parsed; here the parse keeps
a corrupt-record column, so counting rows and reading all columns agree.)

A line gives a row unless it is blank, is not one complete JSON object, or
has a present, non-null field that cannot convert: a JSON string for
``overall``, ``unixReviewTime`` or ``vote``; a non-integer for ``vote`` or
``unixReviewTime``; a non-boolean for ``verified``; a non-object for
``style``.  String fields holding other JSON keep its text; ``style`` values
keep strings, numbers as text, and nulls.  ``vote`` is read as a variant so
that, with ``lenient_vote``, votes written as quoted numbers with thousands
separators ("1,234") become ints instead of dropping the review.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import ensure_checkpointing
from ..schema import REVIEW_COLUMNS, REVIEW_ID, REVIEW_SCHEMA
from .store import Store, read, write

_CORRUPT = "_corrupt_record"
_END = "_end"
VALID = "_valid"
# Input splits whose line offsets are broadcast to the scan (about 100 bytes each).
MAX_BROADCAST_SPLITS = 2_000_000
_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
}


def _parse_schema() -> T.StructType:
    fields = [
        T.StructField(f.name, T.VariantType() if f.name == "vote" else f.dataType) for f in REVIEW_SCHEMA.fields
    ]
    objects = T.ArrayType(T.StructType(fields + [T.StructField(_END, T.StringType())]))
    return T.StructType([T.StructField("objects", objects), T.StructField(_CORRUPT, T.StringType())])


def _vote(v: Column, lenient: bool) -> tuple[Column, Column]:
    """(value, ok) for the variant vote field."""
    kind = F.schema_of_variant(v)
    absent = v.isNull() | (kind == F.lit("VOID"))
    as_long = F.try_variant_get(v, "$", "bigint")
    int_ok = kind.isin(*_INT_TYPES) & as_long.between(INT_MIN, INT_MAX)
    value = F.when(int_ok, as_long.cast("int"))
    ok = absent | int_ok
    if lenient:
        text = F.regexp_replace(F.try_variant_get(v, "$", "string"), ",", "")
        is_text = kind == F.lit("STRING")
        numeric = text.rlike(r"^[+-]?[0-9]+\z")
        value = F.when(is_text & numeric, text.try_cast("int")).otherwise(value)
        ok = ok | is_text
    return value, ok


def parse_reviews(
    lines: DataFrame,
    value_col: str = "value",
    lenient_vote: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Typed reviews from JSON lines; malformed lines give no row.

    Columns are ``keep`` (carried from the input, e.g. file name and line
    number) followed by the eleven review fields in store order.
    """
    return parse_all(lines, value_col, lenient_vote, keep).filter(VALID).drop(VALID)


def parse_all(
    lines: DataFrame,
    value_col: str = "value",
    lenient_vote: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``parse_reviews`` with a row for every line, and whether it is ``VALID``.

    The JSON parser stops at the end of the first value and ignores what
    follows.  So the line is parsed as the first element of an array whose
    second one holds the line's hash; the hash comes back in second place
    only if the line is a single value.
    """
    end = F.hex(F.xxhash64(value_col))
    wrapped = F.concat(F.lit('{"objects":['), F.col(value_col), F.lit(f',{{"{_END}":"'), end, F.lit('"}]}'))
    parsed = lines.select(*keep, end.alias(_END), F.from_json(wrapped, _parse_schema(), PARSE_OPTIONS).alias("_json"))
    parsed = parsed.withColumn("_r", F.get("_json.objects", F.lit(0)))
    vote, vote_ok = _vote(F.col("_r.vote"), lenient_vote)
    complete = F.get("_json.objects", F.lit(1))[_END] == F.col(_END)
    valid = F.col("_r").isNotNull() & F.col(f"_json.{_CORRUPT}").isNull() & complete & vote_ok
    cols = [F.col(f"_r.{c}").alias(c) if c != "vote" else vote.alias("vote") for c in REVIEW_COLUMNS]
    return parsed.select(*keep, *cols, F.coalesce(valid, F.lit(False)).alias(VALID))


def read_review_lines(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """(file_name, line_no, value) from JSON-lines files, gzip or plain.

    Line numbers follow file order even when a plain file is split across
    tasks: lines are counted per split (identified by the file and the
    split's starting byte), a per-file running total of those counts gives
    each split its first line number, and a line's number is that plus its
    position in the split.  A gzip file cannot be split, so it is read by
    one task; when there are fewer files than cores, the lines are spread
    over ``partitions`` (default: the shuffle partition count) so parsing
    runs in parallel.  With at least as many files as cores the scan is
    already parallel and the lines are not shuffled.
    """
    text = spark.read.text(path)
    spread = partitions or (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        if len(text.inputFiles()) < spark.sparkContext.defaultParallelism
        else None
    )
    raw = text.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value"),
    )
    # One row per input split (no text): checkpointed, counted, and joined to
    # the lines map-side while it is small, so the text itself never moves.
    ensure_checkpointing(spark)
    splits = raw.groupBy("file_name", "_split").agg(F.min("_pos").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select(
        "file_name", "_split", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before")
    ).checkpoint(eager=True)
    if starts.count() <= MAX_BROADCAST_SPLITS:
        starts = F.broadcast(starts)
    line_no = F.col("_before") + (F.col("_pos") - F.col("_first")) + 1
    lines = raw.join(starts, ["file_name", "_split"]).select("file_name", line_no.alias("line_no"), "value")
    return lines.repartition(spread) if spread else lines


def read_reviews_json(spark: SparkSession, path: str, lenient_vote: bool = False) -> DataFrame:
    """Reviews from JSON-lines files with the declared schema (never inferred)."""
    return parse_reviews(read_review_lines(spark, path), lenient_vote=lenient_vote)


def write_reviews(df: DataFrame, store: Store, mode: str = "errorifexists") -> None:
    """Store all eleven review fields, map included, and the review id when present."""
    extra = [REVIEW_ID] if REVIEW_ID in df.columns else []
    write(df.select(*REVIEW_COLUMNS, *extra), store, mode)


def read_reviews(spark: SparkSession, store: Store, with_id: bool = False) -> DataFrame:
    """Scan the review store; the eleven fields in store order (and the review id if asked)."""
    return read(spark, store).select(*REVIEW_COLUMNS, *([REVIEW_ID] if with_id else []))


def write_sample(df: DataFrame, path: str) -> None:
    """Write a rating sample as gzip Parquet, replacing earlier output."""
    df.write.mode("overwrite").option("compression", "gzip").parquet(path)


def read_sample(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored sample from its whole folder (every part file)."""
    return spark.read.parquet(path)
