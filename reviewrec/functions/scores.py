"""Score arithmetic as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Dot product of two numeric arrays, summed in double precision.

    Null when either array is null.
    """
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.when(a.isNotNull() & b.isNotNull(), F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v))


def round_half_even(x: Column, digits: int = 1) -> Column:
    """Round a double to ``digits`` decimals, ties to even, on its exact binary value.

    ``format_number`` rounds half-even using the double's exact value (as
    Python's ``round`` does), unlike rounding its shortest decimal form, so
    4.45 (stored just above 4.45) gives 4.5.
    """
    text = F.regexp_replace(F.format_number(x, digits), ",", "")
    return text.cast("double")


def match_percent(score: Column, scale: float = 10.0, cap: float = 100.0) -> Column:
    """The match percentage shown to users.

    score * scale, rounded to one decimal (ties to even), absolute value,
    capped at ``cap``; null for a null or NaN score.
    """
    x = score.cast("double") * F.lit(float(scale))
    bad = score.isNull() | F.isnan(score.cast("double"))
    infinite = F.abs(x) == F.lit(float("inf"))
    value = F.least(F.abs(round_half_even(x, 1)), F.lit(float(cap)))
    return F.when(bad, F.lit(None).cast("double")).when(infinite, F.lit(float(cap))).otherwise(value)
