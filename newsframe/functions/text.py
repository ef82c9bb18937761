"""Text column expressions: trimming, lengths, number recognition, formatting.

All helpers return ``pyspark.sql.Column`` objects built from built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by a control-character trim: U+0000 through U+0020.
CONTROL_TRIM_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# A decimal number with optional sign, fraction and exponent, or NaN / Infinity.
DECIMAL_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$"

# An optionally signed string of digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

NULL_MARKER = "\\N"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def control_trim(c: str | Column) -> Column:
    """Remove every character up to U+0020 at both ends (spaces, tabs, CR, LF, controls)."""
    return F.regexp_replace(col(c), CONTROL_TRIM_PATTERN, "")


def utf16_length(c: str | Column) -> Column:
    """Length in UTF-16 code units: a character outside the BMP counts 2."""
    return (F.octet_length(F.encode(col(c), "UTF-16BE")) / 2).cast("bigint")


def codepoint_length(c: str | Column) -> Column:
    """Length in Unicode code points."""
    return F.length(col(c))


def utf16_sort_key(c: str | Column) -> Column:
    """Binary key that orders strings by UTF-16 code units, as JVM string comparison does."""
    return F.encode(col(c), "UTF-16BE")


def year_prefix(c: str | Column) -> Column:
    """First four code points of the date text; the whole text when shorter."""
    return F.substring(col(c), 1, 4)


def iso_date_prefix(c: str | Column) -> Column:
    """The calendar date in the first ten characters when they form a valid yyyy-MM-dd date."""
    head = F.substring(col(c), 1, 10)
    return F.when(
        head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd")
    )


def parse_decimal(c: str | Column) -> Column:
    """The text as a double when it is a decimal number, NaN or Infinity; NULL otherwise."""
    s = col(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_int32(c: str | Column) -> Column:
    """The text as a bigint when it is a signed digit string within the 32-bit range."""
    s = col(c)
    v = s.try_cast("bigint")
    return F.when(s.rlike(INTEGER_PATTERN) & v.between(INT32_MIN, INT32_MAX), v)


def as_long(c: str | Column) -> Column:
    """Stored number text (outer spaces and controls ignored) as a bigint if it is whole (``5``, ``5.0``); NULL otherwise."""
    s = control_trim(c)
    number = parse_decimal(s)
    whole = F.when((F.abs(number) < 2.0**53) & (F.rint(number) == number), number.try_cast("bigint"))
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint")).otherwise(whole)


def as_double(c: str | Column) -> Column:
    """Stored number text (outer spaces and controls ignored) as a double; NULL otherwise."""
    return parse_decimal(control_trim(c))


def is_number_text(c: str | Column) -> Column:
    """True when a stored cell value reads as a number (integer or double text)."""
    return col(c).rlike(DECIMAL_PATTERN)


def flatten_line_breaks(c: str | Column) -> Column:
    """Replace every tab, CR and LF with one space so the text fits on one TSV line."""
    return F.translate(col(c), "\t\r\n", "   ")


def format_double(c: str | Column) -> Column:
    """Shortest round-trip text of a double: plain in [1e-3, 1e7), else d.dddE[-]n (64.0, 1.0E7)."""
    return col(c).cast("string")
