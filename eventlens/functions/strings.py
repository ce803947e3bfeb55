"""String column functions: tokenising, a Java-compatible string hash, field access."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 1 << 32
_TWO_31 = 1 << 31


def words(text: Column) -> Column:
    """Split text at spaces and line feeds; empty pieces are dropped.

    Every other character (tabs, punctuation, accents) stays inside a word.
    NULL text gives an empty array.
    """
    pieces = F.split(F.coalesce(text, F.lit("")), "[ \\n]", -1)
    return F.filter(pieces, lambda w: w != F.lit(""))


def _wrap_int32(value: Column) -> Column:
    """Reduce a non-negative long modulo 2^32 and read it as a signed int."""
    m = F.pmod(value, F.lit(_TWO_32))
    return F.when(m >= F.lit(_TWO_31), m - F.lit(_TWO_32)).otherwise(m).cast("int")


def java_string_hash(text: Column, factor: int = 1) -> Column:
    """``String.hashCode`` of the JVM (31-based over UTF-16 code units), times
    ``factor``, wrapped to a signed 32-bit integer. NULL text gives NULL.

    Computed with built-in higher-order functions so it stays in generated code.
    """
    utf16 = F.encode(text, "UTF-16BE")
    units = F.octet_length(utf16) / 2
    positions = F.sequence(F.lit(0), (units - 1).cast("int"))

    def step(acc: Column, i: Column) -> Column:
        unit = F.conv(F.hex(F.substr(utf16, i * 2 + 1, F.lit(2))), 16, 10).cast("long")
        return F.pmod(acc * F.lit(31) + unit, F.lit(_TWO_32))

    h = F.when(units == 0, F.lit(0).cast("long")).otherwise(
        F.aggregate(positions, F.lit(0).cast("long"), step))
    signed = _wrap_int32(h).cast("long")
    scaled = F.pmod(signed * F.lit(factor), F.lit(_TWO_32))
    return F.when(text.isNull(), F.lit(None).cast("int")).otherwise(_wrap_int32(scaled))


def field(parts: Column, index: int) -> Column:
    """Element ``index`` (0-based) of an array, NULL when out of range."""
    return F.get(parts, index)
