"""Number checks on text fields and exact decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A decimal number: optional sign, digits with an optional fraction, and an
#: optional exponent.  NaN, Infinity, blanks and type suffixes do not match.
DECIMAL_TEXT = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

#: An optional sign followed by ASCII digits.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

#: ASCII digits only.
DIGITS_TEXT = r"\A[0-9]+\z"

#: An optional minus sign followed by ASCII digits.
SIGNED_DIGITS_TEXT = r"\A-?[0-9]+\z"

_INF = float("inf")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_decimal_text(col: Column | str) -> Column:
    """True when the text is a decimal number in the form above."""
    return F.coalesce(_c(col).rlike(DECIMAL_TEXT), F.lit(False))


def is_integer_text(col: Column | str) -> Column:
    """True when the text is an optional sign and ASCII digits."""
    return F.coalesce(_c(col).rlike(INTEGER_TEXT), F.lit(False))


def matches(col: Column | str, pattern: str) -> Column:
    """Null-safe ``rlike``: false for null text."""
    return F.coalesce(_c(col).rlike(pattern), F.lit(False))


def finite_decimal(col: Column | str) -> Column:
    """The text as a double when it is a decimal number with a finite value."""
    c = _c(col)
    value = c.try_cast("double")
    return F.when(is_decimal_text(c) & (F.abs(value) < F.lit(_INF)), value)


def finite_float(col: Column | str) -> Column:
    """The text as the nearest 32-bit float when that float is finite."""
    c = _c(col)
    value = c.try_cast("float")
    return F.when(
        is_decimal_text(c) & (F.abs(value) < F.lit(_INF).cast("float")), value
    )


def bounded_integer(col: Column | str, pattern: str = SIGNED_DIGITS_TEXT,
                    type_name: str = "bigint") -> Column:
    """The text as an integer when it matches ``pattern`` and fits the type."""
    c = _c(col)
    return F.when(matches(c, pattern), c.try_cast(type_name))


def round_half_away_3_sql(x: str) -> str:
    """SQL text rounding the double expression ``x`` to three decimals, ties away from zero.

    ``round`` in Spark works on the decimal text of a double, so 0.1235
    (stored just below the half) would become 0.124.  Here the magnitude is
    split into a high part with at most 26 significant bits below its leading
    bit and the exact remainder; both scale by 1000 without rounding error,
    so the sign of ``scaled - (k + 0.5)`` decides the tie exactly.  Null, NaN
    and infinities pass through; zero (of either sign) becomes +0.0.

    Written as SQL text so the whole expression crosses into the JVM in one
    call: built from Column objects it takes hundreds of round trips.
    """
    ax = f"abs({x})"
    scale = f"power(2.0D, 26 - greatest(floor(log2({ax})), 0))"
    k = f"CAST(floor({ax} * 1000) AS DOUBLE)"
    hi = f"(CAST(floor({ax} * {scale}) AS DOUBLE) / {scale})"
    up = f"CAST((({hi} * 1000 - ({k} + 0.5D)) + ({ax} - {hi}) * 1000) >= 0 AS DOUBLE)"
    return (f"CASE WHEN NOT ({ax} < CAST('Infinity' AS DOUBLE)) OR {ax} = 0 "
            f"THEN (CASE WHEN {ax} = 0 THEN 0.0D ELSE {x} END) "
            f"ELSE signum({x}) * (({k} + {up}) / 1000) + 0.0D END")


def round_half_away_3(col: str) -> Column:
    """Round column ``col`` to three decimals on its exact binary value, ties away from zero."""
    return F.expr(round_half_away_3_sql(f"CAST(`{col}` AS DOUBLE)"))
