"""License scans: find license notices by diagonal voting, besides a few exact phrases.

Every run of ``GRAM`` words of a text is looked up among the runs of the known notices. A
match at text position p and notice position q votes for the diagonal p - q: an unchanged
notice puts all its votes on one diagonal, and an edited one on a few close by. Close
diagonals are merged into a span, which counts only if it covers enough of the notice and
is not much longer than it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField

from tieout.llm import wordbytes as wb
from tieout.llm.nativewords import text_key

GRAM = 3
#: Diagonals this close to the one before belong to the same span.
CLOSE = 4
#: Least share of a notice's words that a span must cover, and its greatest length in notice lengths.
LEAST_COVER, MOST_STRETCH = 0.6, 1.5

#: Exact phrases and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Public license notices, or their telling part, and their labels.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("mit", "Released under the MIT License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]


def _phrase_columns(batch: pa.RecordBatch) -> list:
    """Word count, phrase places (number, first, last) and labels of each text."""
    words = wb.split(batch.column("text"), wb.LETTERS, lower=True)
    hashes, n = words.hashes(), batch.num_rows
    owners, places, found = [], [], [set() for _ in range(n)]
    for phrase, label in PHRASES.items():
        own = wb.split(pa.array([phrase]), wb.LETTERS).hashes()
        grams, at = wb.ngrams(hashes, words.bounds, len(own))
        at = at[grams == wb.ngrams(own, np.array([0, len(own)]), len(own))[0][0]]
        owner = np.searchsorted(words.bounds, at, side="right") - 1
        owners.append(owner)
        places.append(at - words.bounds[owner])
        for i in np.unique(owner):
            found[i].add(label)
    owner, place = np.concatenate(owners), np.concatenate(places)
    count = np.bincount(owner, minlength=n)
    first, last = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
    np.minimum.at(first, owner, place)
    np.maximum.at(last, owner, place)
    none = count == 0
    return [np.diff(words.bounds), count, pa.array(first, mask=none), pa.array(last, mask=none),
            pa.array([sorted(x) for x in found], pa.list_(pa.string()))]


def scan_phrases(documents: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns with ``n_words``, ``n_base``, ``first_word``, ``last_word`` and ``base`` labels."""
    fields = [StructField(c, LongType()) for c in ("n_words", "n_base", "first_word", "last_word")]
    return wb.derive_columns(documents, keep, "text", [*fields, StructField("base", ArrayType(StringType()))], _phrase_columns)


def _gram_lists(batch: pa.RecordBatch) -> list:
    words = wb.split(batch.column("text"), wb.LETTERS, lower=True)
    grams, at = wb.ngrams(words.hashes(), words.bounds, GRAM)
    return [pa.ListArray.from_arrays(np.searchsorted(at, words.bounds).astype(np.int32), grams.view(np.int64))]


def notice_spans(documents: DataFrame, notices: list[tuple[str, str]]) -> DataFrame:
    """Spans of notices in texts: the text's key, ``label``, ``first_word``, ``words`` and ``cover`` (share of the notice)."""
    spark = documents.sparkSession
    rows = []
    for number, (label, text) in enumerate(notices):
        own = wb.split(pa.array([text]), wb.LETTERS, lower=True).hashes()
        grams, at = wb.ngrams(own, np.array([0, len(own)]), GRAM)
        rows += [(int(g), number, label, int(q), len(own)) for g, q in zip(grams.view(np.int64), at, strict=True)]
    positions = spark.createDataFrame(rows, "gram long, notice int, label string, place int, length int")
    texts = documents.select("text", *text_key(F.col("text")))
    lists = wb.derive_columns(texts, ("text_key", "text_check"), "text", [StructField("grams", ArrayType(LongType()))], _gram_lists)
    votes = (lists.select("text_key", "text_check", F.posexplode("grams").alias("at", "gram"))
             .join(F.broadcast(positions), "gram")
             .groupBy("text_key", "text_check", "notice", "label", "length", (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.collect_set("place").alias("places")))
    along = Window.partitionBy("text_key", "text_check", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > CLOSE, F.lit(False)).cast("int")
    spans = (votes.withColumn("apart", apart).withColumn("span", F.sum("apart").over(along))
             .groupBy("text_key", "text_check", "notice", "label", "length", "span")
             .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
                  F.min(F.col("diagonal") + F.array_min("places")).alias("first_word"),
                  F.max(F.col("diagonal") + F.array_max("places") + GRAM).alias("end")))
    covered = F.size(F.array_distinct(F.flatten(F.transform("places", lambda q: F.sequence(q, q + GRAM - 1)))))
    return (spans.withColumn("words", F.col("end") - F.col("first_word")).withColumn("cover", covered / F.col("length"))
            .where((F.col("cover") >= LEAST_COVER) & (F.col("words") <= MOST_STRETCH * F.col("length")))
            .select("text_key", "text_check", "label", "first_word", "words", "cover"))


def scan_licenses(documents: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns with phrase places, ``labels`` of phrases and notices, and a score.

    The score is 1 for a text with an exact phrase, else the best share of a notice that is
    covered. A null or empty text has no words, no labels and score 0; equal texts get equal
    results.
    """
    best = (notice_spans(documents, NOTICES).groupBy("text_key", "text_check")
            .agg(F.collect_set("label").alias("more"), F.max("cover").alias("cover")))
    keyed = documents.select(*keep, "text", *text_key(F.col("text")))
    found = scan_phrases(keyed, (*keep, "text_key", "text_check")).join(best, ["text_key", "text_check"], "left")
    labels = F.array_sort(F.array_union("base", F.coalesce("more", F.array().cast("array<string>"))))
    return found.select(
        *keep, "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.least(F.coalesce("cover", F.lit(0.0)), F.lit(1.0))).alias("score"))


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's license phrases and notices."""
    return scan_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
