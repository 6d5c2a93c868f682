"""Strict text parsing as native Spark expressions.

The extracts land with every measure as text. These helpers turn text into codes, numbers, flags and
timestamps without Python UDFs, so they stay inside whole-stage codegen and work with ANSI mode on:
every cast is a ``try_cast`` behind a syntax guard.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Cells whose whole text equals one of these read as missing (the CSV reader defaults of pandas).
NULL_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>",
    "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Unicode White_Space characters, as a regex character class body. Written out because Java's
# ``\s`` and RE2's ``\s`` disagree; this form means the same in Spark and DuckDB.
WHITE_SPACE_CLASS = (
    r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
# The same characters as a plain string, for trimming without a regex.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Optional sign, digits with optional point and fraction (or point and digits), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# What most numbers look like; whether the points are in place is left to the cast.
DIGITS_PATTERN = r"^[+-]?[0-9.]+\z"

# Codes that are already as they should be, which most are.
PLAIN_CODE_PATTERN = r"^[A-Z0-9]+\z"

# YYYY-MM-DD, optionally followed by a space or 'T' and HH:MM:SS.
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

# The bigint range in doubles: values from LONG_MIN to below LONG_END, the greatest being LONG_MAX.
LONG_MIN, LONG_END, LONG_MAX = -(2.0**63), 2.0**63, 2.0**63 - 1024


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted(name: str) -> Column:
    """The column of exactly this name, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def null_tokens(c: Column | str) -> Column:
    """NULL when the whole text is a null token; exact match, case and spaces matter."""
    c = _col(c)
    return F.when(c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_edges(c: Column | str) -> Column:
    """Remove Unicode white space from both ends; inner characters are kept."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
_ASCII_UPPER = _ASCII_LOWER.upper()


def upper_unicode(c: Column) -> Column:
    """Upper case with Unicode rules; pure-ASCII text (as many bytes as characters) takes a
    plain letter mapping, which gives the same result without the general case mapper."""
    return F.when(F.length(c) == F.octet_length(c), F.translate(c, _ASCII_LOWER, _ASCII_UPPER)).otherwise(F.upper(c))


def to_code(c: Column | str, missing: str | None = "NAN") -> Column:
    """Comparable code: stripped and upper-cased; a NULL becomes ``missing`` (kept NULL for None)."""
    code = upper_unicode(strip_edges(c))
    return code if missing is None else F.coalesce(code, F.lit(missing))


def landed_code(c: Column | str) -> Column:
    """The comparable code of a landed cell, null tokens included; plain codes are taken as they are."""
    c = _col(c)
    plain = c.rlike(PLAIN_CODE_PATTERN) & ~c.isin([t for t in NULL_TOKENS if re.fullmatch("[A-Z0-9]+", t)])
    return F.when(plain, c).otherwise(to_code(null_tokens(c)))


def _digits_only(c: Column) -> Column:
    """Whether text is only digits and points with an optional sign, and short enough for a finite double.

    The cast to a double also takes names (``inf``), type suffixes (``1d``), hexadecimals, exponents and edge white space.
    One plain character class rules them all out in a single pass over the text.
    """
    text = c.cast("string")
    return text.rlike(DIGITS_PATTERN) & (F.octet_length(text) < 300)


def to_double(c: Column | str) -> Column:
    """Plain decimal text to double; junk, NaN and infinite values give NULL.

    White space at the edges and exponents are allowed, but only text that is not plain digits is searched for them.
    """
    c = _col(c)
    bare = strip_edges(c)
    value = bare.try_cast("double")
    return F.when(_digits_only(c), c.try_cast("double")).when(
        bare.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def whole(x: Column) -> Column:
    """A double without fraction as a bigint; NULL for others and beyond the bigint range."""
    return F.when((x % 1 == 0) & (x >= LONG_MIN) & (x < LONG_END), x.cast("long"))


def truncated(x: Column) -> Column:
    """A double truncated toward zero to a bigint, held at the edge of the bigint range."""
    return F.least(F.greatest(x, F.lit(LONG_MIN)), F.lit(LONG_MAX)).cast("long")


def to_whole(c: Column | str) -> Column:
    """Number text whose value is whole, as a bigint; fractional or junk text gives NULL."""
    x = to_double(c)
    return whole(x)


def clamp_flag(c: Column | str) -> Column:
    """Strict 0/1 flag: missing or junk as 0, clamped to [0, 1], truncated toward zero."""
    x = F.coalesce(to_double(c), F.lit(0.0))
    return F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0)).cast("long")


def truncate_flag(c: Column | str) -> Column:
    """Integer indicator: missing or junk as 0, truncated toward zero, not clamped.

    Values beyond the bigint range are held at its edge so that the result is never NULL.
    """
    x = F.coalesce(to_double(c), F.lit(0.0))
    return truncated(x)


def to_timestamp_iso(c: Column | str) -> Column:
    """ISO date or date-time text to a zone-less timestamp; other forms and impossible dates give NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


#: Java leaves methods of more bytes than this uncompiled, which makes the cleaning of wide tables slow.
COMPILED_METHOD_BYTES = "8000"


def keep_methods_compiled(spark: SparkSession) -> None:
    """Let Spark generate several small methods where one would be too large to compile.

    A limit that the session has set itself stays.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(name) == "65535":  # Spark's default
        spark.conf.set(name, COMPILED_METHOD_BYTES)


def apply_steps(df, steps: dict):
    """Apply per-column chains of Column functions as successive projections.

    ``steps`` maps a column name to a sequence of functions; step i of every column runs in the
    i-th projection. A step that reads its input twice (a guard and a cast) then reads a column
    computed once, because Catalyst does not merge a projection when that would repeat an
    expensive expression.
    """
    keep_methods_compiled(df.sparkSession)
    depth = max((len(v) for v in steps.values()), default=0)
    for i in range(depth):
        df = df.select([steps[c][i](quoted(c)).alias(c) if c in steps and i < len(steps[c]) else quoted(c)
                        for c in df.columns])
    return df
