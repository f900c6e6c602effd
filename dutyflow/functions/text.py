"""Text helpers: splitting logs at a marker, extracting timings, number checks and fixed formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer written as an optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number: optional sign, digits with an optional fraction (or a bare fraction),
# and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# As DECIMAL_PATTERN, and also inf / infinity in any case.
FLOAT_PATTERN = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))\z"
# True or False in any case.
BOOLEAN_PATTERN = r"^(?i:true|false)\z"


def split_before(c: Column, marker: str) -> Column:
    """Text before the first ``marker``; the whole text when the marker is absent."""
    return F.substring_index(c, marker, 1)


def split_from(c: Column, marker: str) -> Column:
    """Text from the first ``marker`` on, marker included; empty when the marker is absent."""
    pos = F.instr(c, marker)
    return F.when(pos > 0, c.substr(pos, F.length(c))).otherwise(F.lit(""))


def split_at_marker(c: Column, marker: str) -> Column:
    """Both parts of the text around the first ``marker``: a struct (before, from), where
    ``from`` keeps the marker and is empty when the marker is absent."""
    return F.struct(split_before(c, marker).alias("before"), split_from(c, marker).alias("from"))


def extract_all(c: Column, pattern: str, group: int = 1) -> Column:
    """Every capture of ``group`` of ``pattern`` in text order, as an array of strings."""
    return F.regexp_extract_all(c, F.lit(pattern), group)


def is_decimal_text(c: Column) -> Column:
    """True when the text is a decimal number with at most one dot and at least one digit."""
    return c.rlike(r"^[0-9]*\.?[0-9]*\z") & c.rlike("[0-9]")


# Dekker's splitting constant for IEEE doubles, 2**27 + 1.
_SPLITTER = 134217729.0
# Above this magnitude, value * 10**digits no longer has an exact integer part in a double.
_EXACT_LIMIT = 2.0**52


def _split(x: float) -> tuple[float, float]:
    t = _SPLITTER * x
    hi = t - (t - x)
    return hi, x - hi


def format_fixed(c: Column, digits: int = 4) -> Column:
    """The number with exactly ``digits`` decimals, a leading minus when negative and no
    thousands separators; NULL stays NULL rather than becoming the text 'null'.

    Rounding is to the nearest multiple of 10**-digits of the exact binary value, an exact tie
    going to the even digit (as C's printf does). Java's ``%.4f`` rounds the shortest decimal
    form instead, which goes the wrong way
    for values such as 123.45625, so the digits are computed with an error-free product:
    |c| * 10**digits = p + err exactly (Dekker), and the fraction of p, corrected by the sign
    of err, decides the rounding. All of it is plain double arithmetic inside codegen.
    """
    scale = 10.0**digits
    sh, sl = _split(scale)
    a = F.abs(c)
    p = a * F.lit(scale)
    t = a * F.lit(_SPLITTER)
    ah = t - (t - a)
    al = a - ah
    err = ((ah * F.lit(sh) - p) + ah * F.lit(sl) + al * F.lit(sh)) + al * F.lit(sl)
    whole = F.floor(p)
    d = (p - whole) - F.lit(0.5)
    exact_tie = (d == 0) & (err == 0)
    up = (d > 0) | ((d == 0) & (err > 0)) | (exact_tie & (F.pmod(whole, F.lit(2)) == 1))
    k = whole + F.when(up, F.lit(1)).otherwise(F.lit(0))
    unit = 10**digits
    # The sign as printf shows it: negative zero keeps its minus, which "c < 0" would miss.
    negative = c.cast("string").startswith("-")
    exact = F.concat(
        F.when(negative, F.lit("-")).otherwise(F.lit("")),
        ((k - F.pmod(k, F.lit(unit))) / F.lit(unit)).cast("long").cast("string"),
        F.lit("."),
        F.lpad(F.pmod(k, F.lit(unit)).cast("string"), digits, "0"),
    )
    inexact = F.isnan(c) | (p >= F.lit(_EXACT_LIMIT))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        inexact, F.format_string(f"%.{digits}f", c)
    ).otherwise(exact)


def cast_double(c: Column, strict: bool = True) -> Column:
    """Decimal text as a double. Malformed text, such as ``0.0021.5``, fails the job when strict and is
    NULL otherwise, whatever the session's ANSI setting."""
    number = F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
    if not strict:
        return number
    return F.when(c.isNotNull() & number.isNull(), F.raise_error(F.concat(F.lit("not a number: "), c))).otherwise(number)
