"""Licence notices and texts in documents, by the word pairs they share with known ones."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.sources.tables import table_path

MIN_DICE = 0.8
#: Full texts, each in a file named by its SPDX identifier.
TEXTS = Path(__file__).with_name("license_texts")

# Notices as commonly written, with the licence's SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
            "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met:"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                         "General Public License as published by the Free Software Foundation, either version 3 of the "
                         "License, or (at your option) any later version."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
)


def _words(text: Column) -> Column:
    """Lower-case words of letters and digits; punctuation separates them."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _word_pairs(words: Column) -> Column:
    """Hashes of the pairs of neighbouring words, in order."""
    return F.transform(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: F.xxhash64(F.get(words, i), w))


def _stretches(hits: Column, n: int) -> Column:
    """Stretches (first, last) of pairs that may match a template of ``n`` pairs, from the places of pairs it has.

    The Dice coefficient of a stretch is high enough where twice its hits less
    MIN_DICE for each of its pairs come to MIN_DICE * n. The sum that ends at a
    hit is the most over all starts, so one pass finds every such stretch.
    """
    none = F.lit(None).cast("int")
    empty = F.struct(none.alias("first"), none.alias("last"), F.lit(0.0).alias("gain"), none.alias("end"), F.lit(0.0).alias("most"),
                     F.array().cast("array<struct<first:int,last:int>>").alias("done"))

    def closed(s: Column) -> Column:
        return F.when(s["most"] >= MIN_DICE * n - 1e-9, F.concat(s["done"], F.array(F.struct(s["first"], s["end"].alias("last"))))).otherwise(s["done"])

    def step(s: Column, at: Column) -> Column:
        gain = s["gain"] + 2 - MIN_DICE * (at - s["last"])
        full = (s["most"] >= MIN_DICE * n - 1e-9) & (at - s["first"] >= n)
        goes_on = F.coalesce((gain > 2 - MIN_DICE) & ~full, F.lit(False))
        better = gain >= s["most"]
        return F.when(goes_on, F.struct(
            s["first"].alias("first"), at.alias("last"), gain.alias("gain"), F.when(better, at).otherwise(s["end"]).alias("end"),
            F.greatest(gain, s["most"]).alias("most"), s["done"].alias("done"))).otherwise(F.struct(
                at.alias("first"), at.alias("last"), F.lit(2 - MIN_DICE).alias("gain"), at.alias("end"),
                F.lit(2 - MIN_DICE).alias("most"), closed(s).alias("done")))

    return F.aggregate(hits, empty, step, closed)


def license_notices(docs: DataFrame) -> DataFrame:
    """The places in each document that match a licence notice or a full licence text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Any
    stretch of words counts, be it part of a line or wrapped over several, where
    the Dice coefficient of its word pairs and the notice's is at least 0.8. Of
    matches that overlap, the one that shares most pairs is returned: ``doc_id``,
    ``line`` where it starts (from 0), ``license`` (SPDX identifier), ``dice``
    and ``notice`` (its lines). Null and empty texts have none; repeated rows
    give repeated matches; ties go to the identifier last in the alphabet.
    """
    spark = docs.sparkSession
    texts = [*NOTICES, *((f.stem, f.read_text()) for f in sorted(TEXTS.glob("*.txt")))]
    known = spark.createDataFrame(texts, "license string, text string").select("license", _words(F.col("text")).alias("words")).select(
        "license", _word_pairs(F.col("words")).alias("pairs")).collect()
    every = sorted({p for k in known for p in k.pairs})

    def matches(license: str, template: list[int]) -> Column:
        distinct, n = sorted(set(template)), len(template)
        hits = F.transform(F.filter("near", lambda x: x["pair"].isin(distinct)), lambda x: x["at"])

        def match(s: Column) -> Column:
            own = F.array_distinct(F.slice("pairs", s["first"] + 1, s["last"] - s["first"] + 1))
            common = F.size(F.array_intersect(own, F.lit(distinct)))
            return F.struct(common.alias("common"), (2 * common / (F.size(own) + len(distinct))).alias("dice"),
                            F.lit(license).alias("license"), s["first"].alias("first"), s["last"].alias("last"))

        # A match shares two thirds of the notice's pairs at least.
        enough = F.size("near") >= MIN_DICE / (2 - MIN_DICE) * n - 1e-9
        return F.when(enough, F.filter(F.transform(_stretches(hits, n), match), lambda m: m["dice"] >= MIN_DICE)).otherwise(F.array())

    fewest = min(len(k.pairs) for k in known) * MIN_DICE / (2 - MIN_DICE)
    pairs = docs.select("doc_id", "text", _words(F.col("text")).alias("words")).withColumn("pairs", _word_pairs(F.col("words")))
    near = pairs.withColumn("near", F.filter(F.transform("pairs", lambda p, i: F.struct(p.alias("pair"), i.alias("at"))),
                                             lambda x: x["pair"].isin(every)))
    found = near.withColumn("found", F.when(F.size("near") >= fewest, F.concat(*[matches(k.license, k.pairs) for k in known])))
    best = F.filter("found", lambda m: ~F.exists("found", lambda o: (o["first"] <= m["last"]) & (m["first"] <= o["last"]) & (
        F.struct(o["common"], o["dice"], o["license"], o["first"]) > F.struct(m["common"], m["dice"], m["license"], m["first"]))))
    # As a generator and not a filter, which Spark would move down and so compute every step again.
    places = found.select("doc_id", "text", F.inline(best)).withColumn("lines", F.split("text", "\n")).withColumn(
        "ends", F.aggregate("lines", F.array().cast("array<int>"), lambda ends, line: F.concat(
            ends, F.array(F.coalesce(F.element_at(F.concat(F.array(F.lit(0)), ends), -1), F.lit(0)) + F.size(_words(line))))))
    # The pair at ``last`` ends with the word after it.
    line = lambda word: F.size(F.filter("ends", lambda end: end <= word))
    return places.withColumn("line", line(F.col("first"))).select(
        "doc_id", "line", "license", "dice",
        F.array_join(F.slice("lines", F.col("line") + 1, line(F.col("last") + 1) - F.col("line") + 1), "\n").alias("notice"))


def license_notices_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all of ``documents``."""
    return license_notices(spark.read.parquet(table_path(tables_dir, "documents")))
