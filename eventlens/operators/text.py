"""Word counts and the inverted index over document text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.strings import words


def word_count(docs: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of every distinct word (case-sensitive, exact code points).

    Words come from splitting at spaces and line feeds. Counting is a plain
    ``groupBy``: each task pre-aggregates its words before the shuffle, so a
    very frequent word costs one row per task, not one per occurrence.
    """
    return docs.select(F.explode(words(F.col(text))).alias("word")) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def inverted_index(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per (word, document) with the word's occurrences there; words
    that are blank after trimming are left out."""
    return docs.select(F.col(doc).alias("doc_id"), F.explode(words(F.col(text))).alias("word")) \
        .where(F.col("word").rlike("\\S")) \
        .groupBy("word", "doc_id").agg(F.count(F.lit(1)).alias("occurrences"))


def postings_lines(index: DataFrame, docs_per_line: int = 100_000) -> DataFrame:
    """Text lines ``word<TAB>doc:count doc:count ...`` with postings sorted by
    document. A word found in very many documents is written on several lines,
    one per range of ``docs_per_line`` document ids, so no single list grows
    with the corpus."""
    chunk = F.floor(F.col("doc_id") / F.lit(docs_per_line))
    grouped = index.groupBy("word", chunk.alias("_chunk")).agg(
        F.sort_array(F.collect_list(F.struct("doc_id", "occurrences"))).alias("p"))
    body = F.array_join(F.transform("p", lambda x: F.concat(x["doc_id"].cast("string"), F.lit(":"),
                                                             x["occurrences"].cast("string"))), " ")
    return grouped.select(F.concat(F.col("word"), F.lit("\t"), body).alias("value"))
