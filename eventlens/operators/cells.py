"""Wide-column (row key, family, qualifier, version, value) tables kept as
ordinary DataFrames: applying a mutation log, scans and row filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_COLUMNS = ["row_key", "family", "qualifier", "version", "value"]


def apply_cell_mutations(puts: DataFrame, row_deletes: DataFrame) -> DataFrame:
    """Final cells after puts (row_key, family, qualifier, version, value) and
    row deletes (row_key, version): a delete hides every put of its row with
    version <= its own. Per cell the highest version wins, then the highest
    value (NULL lowest)."""
    latest_delete = row_deletes.groupBy("row_key").agg(F.max("version").alias("_del"))
    alive = puts.join(latest_delete, "row_key", "left") \
        .where(F.col("_del").isNull() | (F.col("version") > F.col("_del")))
    # Highest version, then highest value, a NULL value lowest (explicit flag,
    # so the choice does not rest on how NULL fields compare).
    ranked = F.struct("version", F.col("value").isNotNull().alias("_has"), F.coalesce("value", F.lit(0.0)).alias("_v"),
                      "value")
    best = alive.groupBy("row_key", "family", "qualifier").agg(F.max(ranked).alias("_c"))
    return best.select("row_key", "family", "qualifier", F.col("_c.version").alias("version"),
                       F.col("_c.value").alias("value"))


def scan_cells(cells: DataFrame, row_key=None, row_regex: str | None = None,
               qualifier_prefix: str | None = None) -> DataFrame:
    """Get or scan: cells meeting every given condition (all cells when none)."""
    cond = F.lit(True)
    if row_key is not None:
        cond = cond & (F.col("row_key") == F.lit(row_key))
    if row_regex is not None:
        cond = cond & F.col("row_key").cast("string").rlike(row_regex)
    if qualifier_prefix is not None:
        cond = cond & F.startswith(F.col("qualifier"), F.lit(qualifier_prefix))
    return cells.where(cond).select(*CELL_COLUMNS)


_OPS = {"=": lambda a, b: a == b, "!=": lambda a, b: a != b, "<": lambda a, b: a < b,
        "<=": lambda a, b: a <= b, ">": lambda a, b: a > b, ">=": lambda a, b: a >= b}


def filter_cell_rows(cells: DataFrame, conditions: list[tuple[str, str, str, str]],
                     keep_missing: bool = True) -> DataFrame:
    """All cells of the rows that pass every condition ``(family, qualifier,
    op, value)``. Values are compared as bytes (UTF-8 of their text form), as
    a wide-column store compares them; a row without the column passes when
    ``keep_missing``. Row decisions are a grouped ``bool_and`` and a semi-join."""
    row_ok = None
    for fam, qual, op, value in conditions:
        col_bytes = F.encode(F.col("value").cast("string"), "UTF-8")
        target = F.encode(F.lit(value), "UTF-8")
        hit = cells.where((F.col("family") == fam) & (F.col("qualifier") == qual)) \
            .groupBy("row_key").agg(F.bool_and(_OPS[op](col_bytes, target)).alias("_ok"))
        rows = cells.select("row_key").distinct().join(hit, "row_key", "left") \
            .select("row_key", F.coalesce(F.col("_ok"), F.lit(keep_missing)).alias("_ok"))
        row_ok = rows if row_ok is None else row_ok.join(rows.withColumnRenamed("_ok", "_ok2"), "row_key") \
            .select("row_key", (F.col("_ok") & F.col("_ok2")).alias("_ok"))
    if row_ok is None:
        return cells.select(*CELL_COLUMNS)
    return cells.join(row_ok.where("_ok").select("row_key"), "row_key", "left_semi").select(*CELL_COLUMNS)


def cells_from_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A mutation log from event rows: a non-'error' event puts its value into
    cell (user, 'f', event type) at version event_id; an 'error' event deletes
    the user's row at version event_id."""
    ok = events.where(F.col("user_id").isNotNull() & F.col("event_type").isNotNull() & F.col("event_id").isNotNull())
    puts = ok.where(F.col("event_type") != "error").select(
        F.col("user_id").alias("row_key"), F.lit("f").alias("family"), F.col("event_type").alias("qualifier"),
        F.col("event_id").alias("version"), "value")
    deletes = ok.where(F.col("event_type") == "error").select(F.col("user_id").alias("row_key"),
                                                              F.col("event_id").alias("version"))
    return puts, deletes
