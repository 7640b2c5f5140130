"""Find licence notices in texts by diagonal voting.

All rolling word groups of every text are joined to the places where they stand in
a few short templates.  A hit votes for the diagonal on which text and template run
in parallel: word number in the text minus word number in the template.  A phrase
stands where its diagonal has all votes.  For longer notices, neighbouring diagonals
merge, so that a word put in or left out doesn't split a notice, and the merged span
counts if it covers enough of the template.  Everything is DataFrame work; only the
templates are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.batches import identified, read_table
from tablecraft.llm.naming import lower_ascii

#: Short phrases whose every exact place counts, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening words of well-known notices, which may stand with small changes.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit-text",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl-notice",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
}

BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NOTICE_WORDS = 3
MOST_SHIFT = 2
LEAST_SHARE = 0.7


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return F.array_remove(F.split(lower_ascii(text), BREAKS), "")


def _templates(spark: SparkSession, notices: dict[str, str]) -> DataFrame:
    """Each word group of each template with its place: groups of two for phrases, of three for notices."""
    rows = []
    for number, (text, label, exact) in enumerate([(t, n, True) for t, n in PHRASES.items()] + [(t, n, False) for t, n in notices.items()]):
        words, size = text.split(), 2 if exact else NOTICE_WORDS
        places = range(len(words) - size + 1)
        rows += [(number, label, exact, size, len(places), at, *(words[at : at + size] + [None])[:3]) for at in places]
    table = spark.createDataFrame(rows, "template int, label string, exact boolean, size int, n_groups int, at int, t0 string, t1 string, t2 string")
    return table.withColumn("group", F.when(F.col("exact"), F.xxhash64("t0", "t1")).otherwise(F.xxhash64("t0", "t1", "t2")))


def _hits(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Votes for each text, template and diagonal: which template places were met, and where."""
    grid = F.arrays_zip(F.col("words").alias("w0"), F.slice("words", 2, F.size("words")).alias("w1"), F.slice("words", 3, F.size("words")).alias("w2"))
    groups = docs.where(F.size("words") > 1).select("doc_id", "copy", F.posexplode(grid).alias("pos", "w")).select("doc_id", "copy", "pos", "w.*")
    groups = groups.withColumn("group", F.explode(F.array(F.xxhash64("w0", "w1"), F.xxhash64("w0", "w1", "w2"))))
    same = (F.col("w0") == F.col("t0")) & (F.col("w1") == F.col("t1")) & (F.col("exact") | (F.col("w2") == F.col("t2")))
    met = groups.join(F.broadcast(templates), "group").where(same)
    keys = ["doc_id", "copy", "template", "label", "exact", "size", "n_groups"]
    return met.groupBy(*keys, (F.col("pos") - F.col("at")).alias("diagonal")).agg(F.collect_set("at").alias("places"), F.min("pos").alias("first"), F.max("pos").alias("last"))


def license_spans(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """Where phrases and notices stand in each text.

    `docs` has doc_id, copy and words.  Returns doc_id, copy, label, `exact` (a base
    phrase), `first_word`, `end_word` and `share`, the covered part of the template.
    """
    hits = _hits(docs, _templates(docs.sparkSession, NOTICES if notices is None else notices))
    columns = ["doc_id", "copy", "label", "exact"]
    phrases = hits.where(F.col("exact") & (F.size("places") == F.col("n_groups")))
    phrases = phrases.select(*columns, F.col("diagonal").alias("first_word"), (F.col("last") + F.col("size")).alias("end_word"), F.lit(1.0).alias("share"))

    along = Window.partitionBy("doc_id", "copy", "template").orderBy("diagonal")
    starts = (F.col("diagonal") - F.lag("diagonal").over(along) > MOST_SHIFT).cast("int")
    runs = hits.where(~F.col("exact")).withColumn("new", F.coalesce(starts, F.lit(0))).withColumn("run", F.sum("new").over(along))
    merged = runs.groupBy(*columns, "template", "run", "size", "n_groups").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n_met"), F.min("first").alias("first_word"), F.max("last").alias("last")
    )
    spans = merged.select(*columns, "first_word", (F.col("last") + F.col("size")).alias("end_word"), (F.col("n_met") / F.col("n_groups")).alias("share"))
    return phrases.unionByName(spans.where(F.col("share") >= LEAST_SHARE))


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """Licence labels of each text.

    Returns doc_id, `n_words`, `n_base` (places of base phrases), `first_word` and
    `last_word` (first and last start of one, else null), `base_labels`, `labels`
    (with those of notices), `score` (largest covered share of a template, 0 without
    a find) and `spans`.  A null text has no words; rows that share id and text get
    the same result; rows without an id are left out.
    """
    docs = identified(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("copy"), words_of(F.col("text")).alias("words"))
    spans = license_spans(docs, notices).distinct()
    base = F.col("exact")
    found = spans.groupBy("doc_id", "copy").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"),
        F.collect_list(F.struct("label", "first_word", "end_word", "share")).alias("spans"),
    )
    counts = docs.select("doc_id", "copy", F.size("words").cast("long").alias("n_words"))
    return counts.join(found, ["doc_id", "copy"], "left").drop("copy").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(read_table(spark, sf_dir, "documents")).drop("spans")
