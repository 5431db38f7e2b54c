"""Column expressions used across the library.

All of them are built from Spark's native expressions so that they stay
inside whole-stage code generation; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A value made only of Unicode decimal digits; a sign, point or space
# disqualifies it, and "" is not a number.
DIGITS_PATTERN = r"\A\p{Nd}+\z"

# A value that is empty once characters U+0000..U+0020 are trimmed from both
# ends (the trimming rule of java.lang.String.trim).  Null is not blank.
BLANK_PATTERN = r"\A[\x00-\x20]*\z"

# Text that reads as a floating-point number after trimming characters
# U+0000..U+0020: an optional sign, digits with an optional point and
# fraction (at least one digit), an optional exponent, or NaN / Inf /
# Infinity in any case.
FLOAT_PATTERN = (
    r"\A[\x00-\x20]*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|(?i:nan|inf|infinity))[\x00-\x20]*\z"
)

# Text that is a number for the column summary: trimmed of white space, an
# optionally signed decimal or scientific literal, or NaN or Infinity in any
# case.
NUMBER_PATTERN = (
    r"\A\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|(?i:nan|infinity))\s*\z"
)


def quote(name: str) -> str:
    """Quote a column name so dots, spaces and backticks are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference by its exact (possibly odd) name."""
    return F.col(quote(name))


def as_text(c: Column) -> Column:
    """Render any value as text; null stays null."""
    return c.cast(T.StringType())


def digits_only(v: Column) -> Column:
    """True when ``v`` holds only Unicode decimal digits (null is false)."""
    return F.coalesce(v.rlike(DIGITS_PATTERN), F.lit(False))


def blank_text(v: Column) -> Column:
    """True when ``v`` is non-null and only control/space characters."""
    return F.coalesce(v.rlike(BLANK_PATTERN), F.lit(False))


def float_text(v: Column) -> Column:
    """True when ``v`` is non-null text that reads as a floating-point number."""
    return F.coalesce(v.rlike(FLOAT_PATTERN), F.lit(False))


def number_text(v: Column) -> Column:
    """True when ``v`` is a number for the column summary."""
    return F.coalesce(v.rlike(NUMBER_PATTERN), F.lit(False))


# White space trimmed around numbers: space, tab, line feed, vertical tab,
# form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"

# The number grammar once white space is trimmed.
NUMBER_CORE = r"\A[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|infinity))\z"


def number_from_text(v: Column) -> Column:
    """The double value of text accepted by :func:`number_text`, else null.

    One pattern match per value; special values are decoded explicitly so
    that case and sign never depend on the cast's own parsing rules.
    """
    t = F.btrim(v, F.lit(WHITE_SPACE))
    low = F.lower(t)
    return (
        F.when(~F.coalesce(t.rlike(NUMBER_CORE), F.lit(False)), F.lit(None).cast("double"))
        .when(low.isin("nan", "+nan", "-nan"), F.lit(float("nan")))
        .when(low.isin("infinity", "+infinity"), F.lit(float("inf")))
        .when(low == "-infinity", F.lit(float("-inf")))
        .otherwise(t.try_cast("double"))
    )


# Sketch size of distinct-count estimates: 2^14 registers, about 0.8 %
# relative standard error.
SKETCH_LG_K = 14


def distinct_estimate(v: Column, lg_k: int = SKETCH_LG_K) -> Column:
    """HyperLogLog estimate of the distinct non-null values of ``v``.

    Uses the DataSketches HLL aggregate, whose sketch is updated in place;
    the estimate is 0 for no values.  The sketch leaves empty text out, so
    that is counted apart.
    """
    estimate = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(v, lg_k)), F.lit(0)).cast("long")
    return estimate + F.coalesce(F.max((v.cast("string") == "").cast("long")), F.lit(0))


def text_length(v: Column) -> Column:
    """Length in Unicode code points; null has length 0."""
    return F.coalesce(F.char_length(v), F.lit(0))


def payload_bytes(columns: list[str]) -> Column:
    """UTF-8 byte length of a row's values joined by commas.

    Null is written as the four letters ``null`` and no line end is counted.
    This is the row "size" used by the disk and runtime partition audits.
    """
    parts = [F.coalesce(as_text(col(c)), F.lit("null")) for c in columns]
    return F.octet_length(F.concat_ws(",", *parts)).cast("long")


def attach_totals(df, totals):
    """Append the columns of the one-row frame ``totals`` to every row of ``df``.

    The totals are a scalar subquery: Spark computes them once and embeds
    the value in the projection, so no join (and no cross product) is
    planned.
    """
    packed = totals.select(F.struct(*[col(c) for c in totals.columns]).alias("__totals"))
    value = packed.scalar()
    return df.select("*", *[value.getField(c).alias(c) for c in totals.columns])


def missing_cell(name: str, data_type: T.DataType, nan_text: bool = False) -> Column:
    """Whether a cell is missing: null, "" in a string column, NaN in a float.

    The test is chosen by type, so no comparison needs an implicit cast;
    empty arrays and structs are not missing.  With ``nan_text`` the text
    ``NaN`` in a string column is missing too, as it is for data that came
    through text files.
    """
    c = col(name)
    if isinstance(data_type, T.StringType):
        if nan_text:
            return c.isNull() | c.isin("", "NaN")
        return c.isNull() | (c == F.lit(""))
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def int_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative longs (no detour through doubles)."""
    r = a % b
    return ((a - r).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("long")


def percent_one_decimal(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` rounded to one decimal, ties to even.

    The rounding is done on the exact ratio with integer arithmetic, so it
    never depends on binary floating point or on a locale.  Null when
    ``whole`` is 0.
    """
    num = part.cast("long") * F.lit(1000)
    den = F.nullif(whole.cast("long"), F.lit(0))
    q = int_div(num, den)
    r = num % den
    up = (F.lit(2) * r > den) | ((F.lit(2) * r == den) & (q % 2 == 1))
    tenths = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return tenths / F.lit(10.0)


def percent_text(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` as text with two decimals, rounded half-up.

    Written for people, as ``15.00 %``.  The rounding uses exact integer
    arithmetic; null when ``whole`` is 0 (a null operand keeps ANSI mode
    from raising a division by zero).
    """
    num = part.cast("long") * F.lit(10000)
    den = F.nullif(whole.cast("long"), F.lit(0))
    hundredths = int_div(F.lit(2) * num + den, F.lit(2) * den)
    text = F.concat(
        int_div(hundredths, F.lit(100)).cast("string"),
        F.lit("."),
        F.lpad((hundredths % 100).cast("string"), 2, "0"),
        F.lit(" %"),
    )
    return text
