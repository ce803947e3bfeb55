"""License notices found by diagonal voting.

Every run of three words of a text is joined by hash to its places in a small
table of template texts. Hits of one notice share the difference between the
place in the text and the place in the template: they lie on one diagonal, and
on neighbouring ones where words were added or left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.text import ascii_lower, let, word_count

GRAM = 3
NEAR_DIAGONALS = 4
COVERED = 0.5
WORD = "[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
WORD_ANY_CASE = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"

# Phrases that name a license; each place where one stands word for word counts.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
# Openings of license notices, found also when some of their words differ.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files to deal in the software without restriction"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the "
                 "license at http www apache org licenses"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)


def _gram_hashes(words: Column) -> Column:
    return F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + j) for j in range(1, GRAM)]))


def template_places(spark: SparkSession, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """One row per place of a word run in a template text."""
    rows = [(n, label, text.split(), n < len(phrases)) for n, (label, text) in enumerate((*phrases, *notices))]
    table = spark.createDataFrame(rows, "template int, label string, words array<string>, phrase boolean")
    runs = F.size("words") - GRAM + 1
    return table.select("template", "label", "phrase", runs.alias("runs"), F.col("words").alias("template_words"),
                        F.posexplode(F.slice(_gram_hashes(F.col("words")), F.lit(1), runs)).alias("place", "gram"))


def license_scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", phrases=PHRASES,
                 notices=NOTICES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_base`` (places of the
    phrases), ``first_word`` and ``last_word`` (their smallest and largest
    start, null without one), ``base_labels`` and ``labels`` (also of notices;
    comma-joined) and ``score`` (the largest share of a template found).

    Texts are read whole, in lower case (A-Z); a null text has no words.
    Templates are at least three words long. Repeated rows get the same result
    each; an empty table gives no rows; other columns are not read.
    """
    body = F.coalesce(text, F.lit(""))
    docs = docs.select(F.col(doc_id).alias("doc_id"), body.alias("_text"))
    key = ["doc_id", "_hash"]
    words = F.regexp_extract_all(ascii_lower(F.col("_text")), F.lit(WORD), F.lit(0))
    runs = docs.select("doc_id", F.xxhash64("_text").alias("_hash"), let(words, lambda w: F.struct(
        w.alias("words"), _gram_hashes(w).alias("grams"))).alias("_runs")) \
        .select(*key, F.col("_runs.words").alias("_words"), F.posexplode_outer("_runs.grams").alias("_at", "gram"))
    # The templates are parameters, not data: their table is as small on any input.
    places = F.broadcast(template_places(docs.sparkSession, phrases, notices))
    # In coalesce, the words are compared where hashes agree only, and are no join key.
    same_words = F.coalesce(F.slice("_words", F.col("_at") + 1, GRAM)
                            == F.slice("template_words", F.col("place") + 1, GRAM), F.lit(False))
    hits = runs.join(places, (runs["gram"] == places["gram"]) & same_words) \
        .select(*key, "template", "label", "phrase", "runs", "_at", "place").distinct()

    diagonals = hits.groupBy(*key, "template", "label", "phrase", "runs", (F.col("_at") - F.col("place")).alias("diagonal")) \
        .agg(F.count(F.lit(1)).alias("votes"))
    along = Window.partitionBy(*key, "template").orderBy("diagonal")
    apart = F.col("phrase") | (F.col("diagonal") - F.lag("diagonal").over(along) > NEAR_DIAGONALS)
    spans = diagonals.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")) \
        .withColumn("span", F.sum("_new").over(along)) \
        .groupBy(*key, "template", "label", "phrase", "runs", "span") \
        .agg(F.min("diagonal").alias("start"), F.least(F.sum("votes") / F.col("runs"), F.lit(1.0)).alias("share"))
    found = spans.where(F.when(F.col("phrase"), F.col("share") == 1).otherwise(F.col("share") >= COVERED))
    base = F.col("phrase")
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    per_doc = found.groupBy(*key).agg(
        F.count(F.when(base, 1)).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"), joined(F.when(base, F.col("label"))).alias("base_labels"),
        joined("label").alias("labels"), F.max("share").alias("score"))
    counts = docs.select("doc_id", F.xxhash64("_text").alias("_hash"),
                         word_count(F.col("_text"), WORD_ANY_CASE).alias("n_words"))
    same_row = counts["doc_id"].eqNullSafe(per_doc["doc_id"]) & (counts["_hash"] == per_doc["_hash"])
    return counts.join(per_doc, same_row, "left").select(
        counts["doc_id"], "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in all documents."""
    return license_scan(spark.read.parquet(f"{data_dir}/documents.parquet"))
