"""Column expressions: splitting delimited text, strict number and date parsing, labels and rounding.

All of these are built-in Spark SQL expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday labels in the order of Spark's dayofweek (1 = Sunday ... 7 = Saturday). Thursday is THR.
WEEKDAY_LABELS = ("SUN", "MON", "TUE", "WED", "THR", "FRI", "SAT")

_DECIMAL_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
_INTEGER_RE = r"^[+-]?[0-9]+\z"
_MDY_RE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c: Column | str, sep: str) -> Column:
    """Split on a literal separator, keeping every empty field (also trailing ones)."""
    return F.split(_col(c), r"\Q" + sep + r"\E", -1)


def field(fields: Column, position: int) -> Column:
    """Zero-based field of a split array; null when the row is too short."""
    return F.get(fields, position)


def is_decimal(c: Column | str) -> Column:
    """True when the text, with surrounding spaces trimmed, is a finite decimal number.

    ``NaN``, ``Infinity``, ``1e999``, ``4.5.1``, ``4,5``, Java's ``4d`` suffix and the empty string are rejected.
    Null input gives false.
    """
    t = F.trim(_col(c))
    finite = F.abs(t.try_cast("double")) < float("inf")
    return F.coalesce(t.rlike(_DECIMAL_RE) & finite, F.lit(False))


def is_int32(c: Column | str) -> Column:
    """True when the trimmed text is a base-10 integer in the 32-bit range (leading zeros allowed)."""
    t = F.trim(_col(c))
    return F.coalesce(t.rlike(_INTEGER_RE) & t.try_cast("int").isNotNull(), F.lit(False))


def is_int64(c: Column | str) -> Column:
    """True when the trimmed text is a base-10 integer in the 64-bit range."""
    t = F.trim(_col(c))
    return F.coalesce(t.rlike(_INTEGER_RE) & t.try_cast("bigint").isNotNull(), F.lit(False))


def to_measure(c: Column | str, dtype: str) -> Column:
    """Text to a number after trimming spaces; callers validate first with is_decimal / is_int32."""
    return F.trim(_col(c)).try_cast(dtype)


def parse_mdy_date(c: Column | str) -> Column:
    """A real calendar date written month/day/year (1-2 digit month and day, 4 digit year), else null.

    ``2/30/2021`` (no such day) and ISO ``2021-03-05`` give null.
    """
    t = _col(c)
    return F.when(t.rlike(_MDY_RE), F.try_to_date(t, "M/d/yyyy"))


def to_trip_date(c: Column | str, fmt: str = "M/d/yyyy") -> Column:
    """Text to a date with the given pattern; null when it does not parse."""
    if fmt == "M/d/yyyy":
        return parse_mdy_date(c)
    return F.try_to_date(_col(c), fmt)


def weekday_label(c: Column | str) -> Column:
    """Three-letter weekday label of a date: SUN MON TUE WED THR FRI SAT.

    Works on a date, so no session time zone is involved.
    """
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS])
    return F.element_at(labels, F.dayofweek(_col(c)))


def round_tenth(c: Column | str) -> Column:
    """Round to one decimal with halves toward positive infinity: floor(10 * x + 0.5) / 10.

    Differs from ``F.round`` (half away from zero on the decimal value): the mean of 1.4 and 2.3
    gives 1.9 here, and -0.25 gives -0.2.
    """
    return F.floor(_col(c) * F.lit(10.0) + F.lit(0.5)).cast("double") / F.lit(10.0)


def pack_columns(*cols: Column | str, sep: str = ",") -> Column:
    """Join columns as text with a separator, numbers printed in plain decimal."""
    return F.concat_ws(sep, *[_col(c).cast("string") for c in cols])
