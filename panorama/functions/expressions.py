"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation, and all of them give the same answer whether or not
``spark.sql.ansi.enabled`` is on: parsing uses ``try_cast`` behind a strict
pattern, division uses ``try_divide`` and dates are only built from months that
were checked first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
)

# The 25 Unicode white-space characters removed from both ends of identifiers
# and of text tested for blankness: U+0009-000D, U+0020, U+0085, U+00A0,
# U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Text accepted as an integer: decimal digits with an optional leading minus.
INTEGER_TEXT = r"^-?[0-9]+\z"
# Text accepted as a number: plain dot-decimal notation, no exponent, no comma.
DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_long(c: Column | str, source_type: DataType | None = None) -> Column:
    """Parse a value as a 64-bit integer, NULL when it is not one.

    Integer columns pass through. Text must be decimal digits with an optional
    leading minus; anything else (empty, ``ND``, ``12.0``, padded text) is NULL,
    as is a number too large for 64 bits. Fractional numbers are rounded half
    away from zero before the cast.
    """
    col = _as_column(c)
    if isinstance(source_type, IntegralType):
        return col.cast("long")
    if isinstance(source_type, (DoubleType, FloatType, DecimalType)):
        return F.round(col).try_cast("long")
    text = col.cast("string")
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("long"))


def safe_double(c: Column | str, source_type: DataType | None = None) -> Column:
    """Parse a value as a double, NULL when it is not a plain number.

    Numeric columns are cast. Text must be in plain dot-decimal notation, so a
    comma decimal (``600,00``), an empty string or ``N/A`` give NULL.
    """
    col = _as_column(c)
    if source_type is not None and not isinstance(source_type, StringType):
        return col.cast("double")
    text = col.cast("string")
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


# The white-space characters one by one, for a set-membership test.
_WHITESPACE_CHARS = list(WHITESPACE)


def _has_edge_whitespace(text: Column) -> Column:
    """True when the first or last character is white space.

    Nearly all values have none, and for them trimming is the identity; this
    hash-set test is several times cheaper than trimming every value.
    """
    return F.left(text, F.lit(1)).isin(_WHITESPACE_CHARS) | F.right(text, F.lit(1)).isin(
        _WHITESPACE_CHARS
    )


def trim_whitespace(c: Column | str) -> Column:
    """Remove the 25 Unicode white-space characters from both ends."""
    text = _as_column(c).cast("string")
    return F.when(_has_edge_whitespace(text), F.btrim(text, F.lit(WHITESPACE))).otherwise(text)


def blank_to_null(c: Column | str) -> Column:
    """Text trimmed of white space, NULL when nothing is left."""
    return F.nullif(trim_whitespace(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True for text that is empty after trimming; NULL text is not blank."""
    text = _as_column(c).cast("string")
    trimmed_empty = _has_edge_whitespace(text) & (F.btrim(text, F.lit(WHITESPACE)) == F.lit(""))
    return text.isNotNull() & F.coalesce((text == F.lit("")) | trimmed_empty, F.lit(False))


def safe_ratio(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """``numerator * scale / denominator`` as a double; NULL for a zero or NULL divisor."""
    den = denominator.cast("double")
    num = numerator.cast("double")
    if scale != 1.0:
        num = num * F.lit(float(scale))
    return F.try_divide(num, F.when(den != F.lit(0.0), den))


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of the month; NULL when the month is not 1-12.

    Years are not range-checked (year 0 and 10000 are dates too); only a year
    beyond what a date can hold gives NULL instead of an error.
    """
    y = _as_column(year)
    m = _as_column(month)
    return F.when(
        m.between(1, 12) & y.between(-5_000_000, 5_000_000),
        F.make_date(y.cast("int"), m.cast("int"), F.lit(1)),
    )


def year_start(year: Column | str) -> Column:
    """1 January of the year."""
    return month_start(year, F.lit(1))


def year_last_month(year: Column | str) -> Column:
    """1 December of the year, the last month a yearly value can cover."""
    return month_start(year, F.lit(12))


def strict_greatest(*cols: Column) -> Column:
    """Largest value, NULL as soon as any argument is NULL (Spark's ``greatest`` skips NULLs)."""
    present = cols[0].isNotNull()
    for c in cols[1:]:
        present = present & c.isNotNull()
    return F.when(present, F.greatest(*cols))


def strict_least(*cols: Column) -> Column:
    """Smallest value, NULL as soon as any argument is NULL."""
    present = cols[0].isNotNull()
    for c in cols[1:]:
        present = present & c.isNotNull()
    return F.when(present, F.least(*cols))


def round_half_even(c: Column, digits: int = 2) -> Column:
    """Round a double half-to-even the way NumPy does: ``rint(x * 10^d) / 10^d``.

    Spark's ``round`` rounds half up and ``bround`` rounds the decimal text of the
    double; scaling and ``rint`` rounds the binary value instead, so one NULL in
    800 rows reports 0.12, not 0.13.
    """
    factor = float(10**digits)
    return F.rint(c * F.lit(factor)) / F.lit(factor)


def percentage(count: Column, total: Column) -> Column:
    """``count / total * 100`` as a double, NULL for an empty total."""
    rows = F.when(total != F.lit(0), total.cast("double"))
    return F.try_divide(count.cast("double"), rows) * F.lit(100.0)


def finite(c: Column) -> Column:
    """The value as a double; NULL for NaN and infinite ones."""
    value = c.cast("double")
    return F.when(F.abs(value) < float("inf"), value)  # NaN is greater than any number
