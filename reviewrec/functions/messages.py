"""Request and response message codecs, as column expressions.

A request is a bare JSON string holding the reviewer id, quotes included.
A response is a JSON object with ``scores`` (best first) and ``asin_list``,
and, in the current format, ``request_id``, ``user_id`` and ``status``.
Decoding uses Spark's variant parser so one malformed field or element does
not discard the rest of a message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESPONSE_FIELDS = ("request_id", "user_id", "status", "scores", "asin_list")
_NUMERIC = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def encode_request(user_id: Column) -> Column:
    """The id as a JSON string: quotes, backslashes and control characters escaped.

    Spark's JSON writer escapes a one-element array; the brackets are cut off.
    """
    wrapped = F.to_json(F.array(user_id))
    return F.when(user_id.isNotNull(), wrapped.substr(F.lit(2), F.length(wrapped) - F.lit(2)))


def parsed(value: Column) -> Column:
    """The message text parsed once as a variant (null unless it is one JSON value).

    The parser ignores what follows the first value, so the text is parsed as
    the first element of an array; its hash must come back as the second.
    """
    end = F.hex(F.xxhash64(value))
    both = F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"'), end, F.lit('"]')))
    return F.when(F.try_variant_get(both, "$[1]", "string") == end, F.try_variant_get(both, "$[0]", "variant"))


def request_user(v: Column) -> Column:
    """The user id from a parsed request: the string if ``v`` is one JSON string, else null."""
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))


def decode_request(value: Column) -> Column:
    """The user id if ``value`` is exactly one JSON string (white space around it allowed), else null."""
    return request_user(parsed(value))


def _is_numeric(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.isin(*_NUMERIC) | t.startswith("DECIMAL")


def _string_field(obj: Column, name: str) -> Column:
    f = F.try_variant_get(obj, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(f) == F.lit("STRING"), F.variant_get(f, "$", "string"))


def response_fields(v: Column) -> Column:
    """The five response fields of a parsed message; all null unless it is a JSON object.

    ``scores`` keeps its length and order, non-numbers becoming null;
    ``asin_list`` keeps string elements, others becoming null.
    """
    is_obj = F.schema_of_variant(v).startswith("OBJECT")

    def array_of(name: str, convert) -> Column:
        arr = F.try_variant_get(v, f"$.{name}", "array<variant>")
        return F.transform(arr, convert)

    scores = array_of("scores", lambda e: F.when(_is_numeric(e), F.variant_get(e, "$", "double")))
    asins = array_of(
        "asin_list", lambda e: F.when(F.schema_of_variant(e) == F.lit("STRING"), F.variant_get(e, "$", "string"))
    )
    fields = {
        "request_id": _string_field(v, "request_id"),
        "user_id": _string_field(v, "user_id"),
        "status": _string_field(v, "status"),
        "scores": scores,
        "asin_list": asins,
    }
    return F.when(is_obj, F.struct(*[c.alias(k) for k, c in fields.items()]))


def decode_response(value: Column) -> Column:
    """``response_fields`` of the message text (see ``decode_responses`` to parse once per row)."""
    return response_fields(parsed(value))


def decode_requests(df: DataFrame, value_col: str = "value", out_col: str = "user_id") -> DataFrame:
    """Add the decoded user id, parsing each message once."""
    return df.withColumn("_msg", parsed(F.col(value_col))).withColumn(out_col, request_user(F.col("_msg"))).drop("_msg")


def decode_responses(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the five response fields as columns, parsing each message once."""
    with_v = df.withColumn("_msg", parsed(F.col(value_col)))
    return with_v.withColumn("_resp", response_fields(F.col("_msg"))).select(
        *[c for c in df.columns], *[F.col(f"_resp.{k}").alias(k) for k in RESPONSE_FIELDS]
    )


def encode_response(
    scores: Column, asin_list: Column, request_id: Column | None = None, user_id: Column | None = None, status: Column | None = None
) -> Column:
    """A JSON object with the given fields (optional ones left out when not given)."""
    parts = []
    if request_id is not None:
        parts.append(request_id.alias("request_id"))
    if user_id is not None:
        parts.append(user_id.alias("user_id"))
    if status is not None:
        parts.append(status.alias("status"))
    parts.append(F.transform(scores, lambda s: s.cast("double")).alias("scores"))
    parts.append(asin_list.alias("asin_list"))
    return F.to_json(F.struct(*parts))
