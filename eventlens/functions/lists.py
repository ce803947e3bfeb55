"""Column functions for comma-separated id lists and other list-valued text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_list(text: Column, sep: str = ",", absent: str = "null") -> Column:
    """Parse a separated id list into ``array<bigint>``.

    Items are trimmed; empty items and items that are not integers are
    skipped. The absent marker (default the text ``null``) and SQL NULL give an
    empty array, so the result can be exploded without special cases.
    """
    items = F.transform(F.split(text, _regex_literal(sep), -1), lambda x: F.trim(x))
    ids = F.transform(items, lambda x: x.try_cast("bigint"))
    kept = F.filter(ids, lambda x: x.isNotNull())
    return F.when(text.isNull() | (text == F.lit(absent)), F.array().cast("array<bigint>")).otherwise(kept)


def strict_id_list(text: Column, sep: str = ",", absent: str = "null") -> Column:
    """Parse an id list for ingestion: NULL for the absent marker, and NULL items
    where an item does not parse (so callers can reject the row).
    Empty items are dropped."""
    items = F.filter(F.transform(F.split(text, _regex_literal(sep), -1), lambda x: F.trim(x)),
                     lambda x: x != F.lit(""))
    return F.when(text.isNull() | (text == F.lit(absent)), F.lit(None).cast("array<bigint>")) \
        .otherwise(F.transform(items, lambda x: x.try_cast("bigint")))


def list_has_bad_item(text: Column, sep: str = ",", absent: str = "null") -> Column:
    """True when a non-empty item of the list is not an integer."""
    items = F.filter(F.transform(F.split(text, _regex_literal(sep), -1), lambda x: F.trim(x)),
                     lambda x: x != F.lit(""))
    bad = F.exists(items, lambda x: x.try_cast("bigint").isNull())
    return F.when(text.isNull() | (text == F.lit(absent)), F.lit(False)).otherwise(bad)


def _regex_literal(sep: str) -> str:
    """Escape a plain separator for Spark's regex-based ``split``."""
    special = set(".^$*+?()[]{}|\\")
    return "".join("\\" + ch if ch in special else ch for ch in sep)
