"""File and table sources and sinks: text lines, whole files, delimited export,
partitioned tables, JDBC and small-file compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CODECS = {"none": None, "gzip": "gzip", "bzip2": "bzip2", "deflate": "deflate", "snappy": "snappy"}


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the files under ``path`` with the source file name."""
    return spark.read.text(path).select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("file"))


def read_key_value(spark: SparkSession, path: str, sep: str = " ") -> DataFrame:
    """Lines split at the first separator into key and value."""
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), sep.replace("\\", "\\\\").replace("|", "\\|"), 2)
    return lines.select(F.get(parts, 0).alias("key"), F.get(parts, 1).alias("value"))


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One unsplit record per file: ``path`` and binary ``content``."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def pack_small_files(spark: SparkSession, src: str, dst: str, files_per_task: int = 1000) -> DataFrame:
    """Compact a folder of many small files into a Parquet dataset of
    ``(path, content)``; the number of output files follows the number of
    input files instead of one file per input."""
    files = read_whole_files(spark, src)
    n_files = files.select("path").count()  # opens no file
    parts = max(1, -(-n_files // files_per_task))
    files.repartition(parts).write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)


def delimited_lines(df: DataFrame, sep: str = "_") -> DataFrame:
    """Each row as one text line: columns in order, as text, joined by ``sep``
    (NULL as an empty field), no quoting."""
    return df.select(F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
                     .alias("line"))


def write_delimited(df: DataFrame, path: str, sep: str = "_", codec: str = "none", mode: str = "overwrite") -> None:
    """Write rows as delimited text lines, optionally compressed with one of ``CODECS``."""
    if codec not in CODECS:
        raise ValueError(f"unknown codec {codec!r}; choose one of {', '.join(CODECS)}")
    writer = delimited_lines(df, sep).write.mode(mode)
    if CODECS[codec]:
        writer = writer.option("compression", CODECS[codec])
    writer.text(path)


def write_lines(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> None:
    """Write one text line per row from a string column."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def write_routed(df: DataFrame, route: str, value: str, path: str) -> None:
    """Write each route to its own folder ``path/route=<name>`` as text lines."""
    df.select(F.col(route), F.col(value).alias("value")).write.mode("overwrite").partitionBy(route).text(path)


def load_table(df: DataFrame, table: str, partition_by: list[str] | None = None, mode: str = "error",
               location: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Create or load a catalogue table in a columnar format, partitioned as
    asked. Modes: error, append, overwrite (of the partitions written) and
    ignore. ``location`` makes it an external table at that folder."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    exists = spark.catalog.tableExists(table)
    writer = df.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if location:
        writer = writer.option("path", location)
    if exists and mode == "overwrite":
        df.write.insertInto(table, overwrite=True)
    elif exists and mode == "append":
        df.write.insertInto(table, overwrite=False)
    else:
        writer.mode(mode).saveAsTable(table)
    return spark.table(table)


def list_tables(spark: SparkSession) -> DataFrame:
    """The catalogue's tables as a DataFrame."""
    return spark.sql("SHOW TABLES")


def read_jdbc(spark: SparkSession, url: str, table: str, columns: list[str] | None = None,
              where: str | None = None, partition_column: str | None = None, lower: int = 0,
              upper: int = 0, partitions: int = 1, properties: dict | None = None) -> DataFrame:
    """Read a relational table; projection and filter are pushed into the
    source query, and a numeric column splits the read over tasks."""
    query = f"SELECT {', '.join(columns) if columns else '*'} FROM {table}"
    if where:
        query += f" WHERE {where}"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) t")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = reader.option("partitionColumn", partition_column).option("lowerBound", lower) \
            .option("upperBound", upper).option("numPartitions", partitions)
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 1000,
               properties: dict | None = None) -> None:
    """Insert rows into a relational table in batches of ``batch_size``."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()


def copy_rows(df: DataFrame, columns: list[str], condition, target: str, fmt: str = "parquet",
              mode: str = "append", jdbc_url: str | None = None, batch_size: int = 1000) -> DataFrame:
    """Copy the selected columns of the rows meeting ``condition`` into a
    target folder (``fmt``) or, with ``jdbc_url``, a relational table in
    batches. The filter and projection reach the source scan."""
    rows = df.where(condition).select(*columns)
    if jdbc_url:
        write_jdbc(rows, jdbc_url, target, mode, batch_size)
    else:
        rows.write.format(fmt).mode(mode).save(target)
    return rows


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",",
                   sentinels: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed positional fields of delimited text, trimmed, with per-column
    sentinel values (such as -1 or 'null') turned into NULL.

    Returns ``(rows, rejects)``: a line whose fields do not fit the schema is
    kept in ``rejects`` with its raw text instead of failing the job."""
    opts = {"sep": sep, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt",
            "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"}
    lines = spark.read.text(path).where(F.col("value") != "")
    parsed = lines.select("value", F.from_csv("value", schema + ", _corrupt string", opts).alias("r"))
    rejects = parsed.where(F.col("r._corrupt").isNotNull()).select(F.col("value").alias("line"))
    rows = parsed.where(F.col("r._corrupt").isNull()).select("r.*").drop("_corrupt")
    for col, marker in (sentinels or {}).items():
        rows = rows.withColumn(col, F.when(F.col(col) == F.lit(marker), F.lit(None)).otherwise(F.col(col)))
    return rows, rejects


def read_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """JSON lines; declare ``schema`` for production reads (inference scans
    the data first)."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)


def read_nested_delimited(spark: SparkSession, path: str, fields: list[tuple[str, str]], sep: str = ",",
                          item_sep: str = "_", key_sep: str = ":") -> DataFrame:
    """Text with field, collection-item and map-key separators into typed
    columns. ``fields`` lists (name, kind) with kind 'string', 'int', 'array',
    'map' (string to int) or 'struct:a,b' (item-separated struct fields)."""
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), _plain(sep), -1)
    cols = []
    for i, (name, kind) in enumerate(fields):
        raw = F.get(parts, i)
        if kind == "array":
            cols.append(F.split(raw, _plain(item_sep), -1).alias(name))
        elif kind == "map":
            m = F.str_to_map(raw, F.lit(item_sep), F.lit(key_sep))
            cols.append(F.transform_values(m, lambda k, v: v.try_cast("int")).alias(name))
        elif kind.startswith("struct:"):
            names = kind.split(":", 1)[1].split(",")
            items = F.split(raw, _plain(item_sep), -1)
            cols.append(F.struct(*[F.get(items, j).alias(n) for j, n in enumerate(names)]).alias(name))
        elif kind == "int":
            cols.append(raw.try_cast("int").alias(name))
        else:
            cols.append(raw.alias(name))
    return lines.select(*cols)


def _plain(sep: str) -> str:
    special = set(".^$*+?()[]{}|\\")
    return "".join("\\" + ch if ch in special else ch for ch in sep)


def write_columnar(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "error",
                   partition_by: list[str] | None = None) -> None:
    """Write Parquet or ORC with the error, append, overwrite or ignore mode."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def sql_query(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run SQL over the given frames, each visible under its keyword name
    (session-scoped temporary views). Paths can be queried directly as
    ``parquet.`/path```."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def write_documents(df: DataFrame, path: str, id_col: str, mode: str = "overwrite") -> None:
    """Bulk-write rows as JSON documents keyed by ``id_col`` (``_id``)."""
    docs = df.select(F.col(id_col).cast("string").alias("_id"), F.to_json(F.struct(*df.columns)).alias("doc"))
    docs.write.mode(mode).json(path)


def read_documents(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Scan stored JSON documents back as typed rows."""
    return spark.read.json(path).select(F.from_json("doc", schema).alias("d")).select("d.*")


def foreach_partition_sink(df: DataFrame, fn) -> None:
    """Hand every partition's rows to a user writer on the executors."""
    df.foreachPartition(fn)
