"""Parsing raw text fields into typed values, nulling what does not parse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A decimal or exponent numeral such as 12.0, .5, 12. or 1.2e1.
_NUMERAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Raw booking times are written as YYYY-MM-DD HH:MM:SS.
_WALLCLOCK_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _whole_numeral(text: Column) -> Column:
    """Whether a numeral's value is a whole number, judged by its digits alone."""
    fraction = F.length(F.regexp_extract(text, r"\.([0-9]*)", 1))
    exponent = F.coalesce(F.regexp_extract(text, r"[eE]([+-]?[0-9]+)", 1).try_cast("int"), F.lit(0))
    digits = F.regexp_replace(F.regexp_replace(text, r"[eE].*", ""), r"[^0-9]", "")
    zeros = F.length(digits) - F.length(F.regexp_replace(digits, r"0+\z", ""))
    return (zeros >= fraction - exponent) | (zeros == F.length(digits))


def customer_id(text: Column) -> Column:
    """Parse customer id text into a BIGINT.

    Leading and trailing spaces are stripped.  Integer text (``12``, ``+12``)
    and decimal or exponent numerals with a whole value (``12.0``, ``1.2e1``)
    parse; anything else, or a value outside BIGINT, becomes null.  The
    numeral is read as an exact decimal, so no float rounding is involved.
    """
    s = F.trim(text)
    as_decimal = s.try_cast("decimal(38,18)")
    return (
        F.when(s.rlike(_INTEGER_TEXT), s.try_cast("bigint"))
        .when(s.rlike(_NUMERAL_TEXT) & _whole_numeral(s), as_decimal.try_cast("bigint"))
        .cast("bigint")
    )


def wallclock_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` text into a TIMESTAMP_NTZ.

    The value is read as wall-clock time with no zone, so the session time
    zone never changes it.  Text of another shape or an impossible date is
    null.
    """
    def part(pos: int, n: int) -> Column:
        return F.substring(text, pos, n).cast("int")

    return F.when(
        text.rlike(_WALLCLOCK_TEXT),
        F.try_make_timestamp_ntz(
            part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
            F.substring(text, 18, 2).cast("decimal(8,6)"),
        ),
    )


def finite(col: Column) -> Column:
    """True when a double is neither null nor NaN."""
    return col.isNotNull() & ~F.isnan(col)
