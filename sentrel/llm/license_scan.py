"""Licence notices: parts of texts that match a template by Dice coefficient over word bigrams.

The Dice coefficient of two sets of bigrams is twice their common bigrams over the
sum of their sizes. It can only reach the threshold when the sizes are close and the
text holds most of the template's bigrams, so most texts are ruled out by a count of
those. Bigrams meet the few template bigrams in a broadcast join.

In the texts that are left, each line is a unit, and so is a text of several lines. Notices
also lie inside lines or run over several, so windows of about each template's
length slide over all words of the text. Licences quote each other's wording, so of the
templates that match the same part of a text only the best one counts. Case, punctuation, comment signs and
spacing do not count. A null or empty text has no notice.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentrel.llm.storage import documents, written

LEAST_DICE = 0.75
UNIT = 1_000_000  # positions are counted in millionths of a template's length, so that one window frame fits all templates

# Notices by which texts state their licence.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 (notice)": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                           "except in compliance with the License. You may obtain a copy of the License at "
                           "http://www.apache.org/licenses/LICENSE-2.0",
    "MIT": "Released under the MIT License.",
    "MIT (permission)": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                        "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                        "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                        "furnished to do so, subject to the following conditions:",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0 or later": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                        "General Public License as published by the Free Software Foundation; either version 2 of the "
                        "License, or (at your option) any later version.",
    "GPL-3.0 or later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                        "General Public License as published by the Free Software Foundation, either version 3 of the "
                        "License, or (at your option) any later version.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related rights to this work.",
}


def full_texts() -> dict[str, str]:
    """The complete licences, as LICENSE files hold them."""
    return {f"{file.name.removesuffix('.txt')} (full text)": file.read_text("utf-8")
            for file in sorted(files("sentrel.llm").joinpath("licenses").iterdir(), key=lambda file: file.name)}


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _pairs(text: Column) -> Column:
    words = _words(text)
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_compact(pairs)


def word_bigrams(text: Column) -> Column:
    """The distinct pairs of neighbouring words, in lower case without punctuation."""
    return F.array_distinct(_pairs(text))


def _placed_bigrams(text: Column) -> Column:
    """All pairs of neighbouring words in order, across line breaks, each with the line on which it begins."""
    words = F.flatten(F.transform(F.split(text, "\n"), lambda line, at: F.transform(
        F.filter(_words(line), lambda w: w != ""), lambda w: F.struct(w.alias("word"), at.alias("line")))))
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(1))), lambda a, b: F.struct(
        F.concat(a["word"], F.lit(" "), b["word"]).alias("bigram"), a["line"].alias("line")))
    return F.filter(pairs, lambda p: p["bigram"].isNotNull())


def _templates(spark: SparkSession, templates: dict[str, str]) -> DataFrame:
    """``license, length, bigrams, template_size``: one row per template; ``length`` counts repeated bigrams too."""
    rows = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in templates.items()])
    return spark.range(1).select(F.inline(rows)).select("license", F.size(_pairs(F.col("text"))).alias("length"), word_bigrams(F.col("text")).alias("bigrams")).withColumn(
        "template_size", F.size("bigrams"))


def _possible(texts: DataFrame, sets: DataFrame, bound: float) -> DataFrame:
    """``doc_id, license`` where a text holds enough of a template's bigrams for any part of it to match.

    Short bigrams are frequent in all texts. Half as many as a match needs are left out, and the rest must still occur.
    """
    spare = F.floor(F.col("template_size") * bound / 2).cast("int")
    longest = F.reverse(F.array_sort(F.transform("bigrams", lambda b: F.struct(F.length(b).alias("chars"), b.alias("bigram")))))
    rare = sets.select("license", (F.col("template_size") * bound - spare).alias("needed"),
                       F.explode(F.slice(longest, 1, F.col("template_size") - spare)["bigram"]).alias("bigram"))
    held = texts.select("doc_id", F.explode(word_bigrams(F.col("text"))).alias("bigram")).join(F.broadcast(rare), "bigram")
    return held.groupBy("doc_id", "license", "needed").agg(F.count("*").alias("held")).where("held >= needed - 1e-6").select("doc_id", "license")


def _units(texts: DataFrame, sets: DataFrame, least: float, bound: float) -> DataFrame:
    """Matches of single lines, and of whole texts as line -1."""
    known = sets.select("license", "template_size", F.explode("bigrams").alias("bigram"))
    lines = F.split("text", "\n")
    units = texts.select("doc_id", F.posexplode(lines).alias("line", "unit")).unionByName(
        texts.where(F.size(lines) > 1).select("doc_id", F.lit(-1).alias("line"), F.col("text").alias("unit")))
    bigrams = (units.select("doc_id", "line", word_bigrams(F.col("unit")).alias("bigrams"))
               .select("doc_id", "line", F.size("bigrams").alias("size"), F.explode("bigrams").alias("bigram")))
    near = (F.col("size") >= bound * F.col("template_size")) & (F.col("template_size") >= bound * F.col("size"))
    common = (bigrams.join(F.broadcast(known), "bigram").where(near)
              .groupBy("doc_id", "line", "license", "size", "template_size").agg(F.count("*").alias("common"),
                                                                              F.count_distinct("bigram").alias("distinct")))
    dice = 2 * F.col("distinct") / (F.col("size") + F.col("template_size"))
    best = F.max(F.struct("dice", "license")).over(Window.partitionBy("doc_id", "line"))
    return (common.where(dice >= least).select(
        "doc_id", "line", "license", dice.alias("dice"), F.floor(F.col("common") / F.col("distinct")).alias("n"))
        .withColumn("best", best).where("license = best.license").drop("best"))


def _best_in_place(matches: DataFrame) -> DataFrame:
    """Of matches of about the same part of a text, only the best one; of equally good ones, the last by name.

    ``matches`` has ``row, license, length, start, size, dice``. Two compete if their templates' lengths differ by less
    than a factor of two and their middles lie within about half a length. So a notice inside a whole licence stays.
    """
    scale = F.floor(2 * F.log2("length")).cast("int")
    seen = matches.withColumn("own", scale).withColumn("scale", F.explode(F.array(scale - 1, scale, scale + 1))).withColumn(
        "middle", F.floor((F.col("start") + F.col("size") / 2) * UNIT / F.pow(F.lit(2.0), F.col("scale") / 2)))
    around = Window.partitionBy("row", "scale").orderBy("middle").rangeBetween(-UNIT // 2, UNIT // 2)
    return (seen.withColumn("best", F.max(F.struct("dice", "license")).over(around))
            .where("scale = own AND license = best.license").drop("own", "scale", "middle", "best"))


def _windows(texts: DataFrame, possible: DataFrame, sets: DataFrame, least: float, bound: float) -> DataFrame:
    """Matches of word windows; ``line`` is the one on which the window begins.

    A window gains 2 for each template bigram and loses ``least`` for each bigram of its own. The best window up to
    each template bigram then starts where the running sum was least, and of windows that overlap the best one stays.
    """
    known = sets.select("license", "length", F.explode("bigrams").alias("bigram"))
    hits = (texts.select("row", "doc_id", F.posexplode("placed.bigram").alias("at", "bigram")).join(F.broadcast(known), "bigram")
            .join(possible.toDF("id", "name"), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("license") == F.col("name")), "left_semi"))
    own = Window.partitionBy("row", "license")
    hits = hits.withColumn("rank", F.row_number().over(own.orderBy("at"))).withColumn(
        "spot", F.floor(F.col("at") * F.lit(UNIT).cast("bigint") / F.col("length")))
    before = F.struct((2 * (F.col("rank") - 1) - least * F.col("at")).alias("sum"), "at", "rank")

    def best(reach: float) -> Column:
        start = F.min(before).over(own.orderBy("spot").rangeBetween(1 - int(reach * UNIT), 0))
        size = F.col("at") - start["at"] + 1
        return F.struct((2 * (F.col("rank") - start["rank"] + 1) / (size + F.col("length"))).alias("score"),
                        (-F.col("at")).alias("end"), size.alias("size"))

    ends = hits.select("row", "license", "spot", F.greatest(*[best(reach) for reach in (1, 1.25, 1 / bound)]).alias("window"))
    ends = ends.where(F.col("window.score") >= bound).withColumn(
        "top", F.max("window").over(own.orderBy("spot").rangeBetween(-UNIT // 2, UNIT // 2))).where("window = top")
    part = F.slice("placed", 2 - F.col("window.end") - F.col("window.size"), F.col("window.size"))
    found = (ends.join(texts.select("row", "doc_id", "placed"), "row").join(F.broadcast(sets), "license")
             .select("row", "doc_id", "license", "length", "bigrams", "template_size", part.alias("part"),
                     (1 - F.col("window.end") - F.col("window.size")).alias("start"), F.col("window.size").alias("size"))
             .select("*", F.col("part")[0]["line"].alias("line"), F.array_distinct("part.bigram").alias("own")))
    dice = 2 * F.size(F.array_intersect("own", "bigrams")) / (F.size("own") + F.col("template_size"))
    matches = found.select("row", "doc_id", "line", "license", "length", "start", "size", dice.alias("dice")).where(F.col("dice") >= least)
    return (_best_in_place(matches).groupBy("doc_id", "line", "license").agg(F.max("dice").alias("dice"), F.count("*").alias("n")))


def find_notices(docs: DataFrame, templates: dict[str, str] | None = None, least: float = LEAST_DICE,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, line, license, dice, n``: the best match of each template that begins on a line, and how many do.

    ``line`` counts from 0 and is -1 for a whole text. Repeated rows of the input repeat in ``n``.
    """
    sets = written(_templates(docs.sparkSession, templates or TEMPLATES | full_texts()).coalesce(1), "license-templates")
    bound = least / (2 - least)  # the smaller set has at least this share of the larger one's size
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    possible = written(_possible(texts, sets, bound), "possible-licenses")
    ids = possible.select(F.col("doc_id").alias("id")).distinct()
    texts = written(texts.join(ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text", _placed_bigrams(F.col("text")).alias("placed")), "licensed-texts")
    return (_units(texts, sets, least, bound).unionByName(_windows(texts, possible, sets, least, bound))
            .groupBy("doc_id", "line", "license").agg(F.max("dice").alias("dice"), F.max("n").alias("n")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_notices(documents(spark, data_dir))
