"""Checks and profiles of the labelled pairs, run before training or evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentrel.functions.text import normalised_word, whitespace_pieces

# Trimming set for "blank" sentences: space, tab, newline, carriage return.
_BLANK_EDGES = "^[ \\t\\n\\r]+|[ \\t\\n\\r]+$"


def _blank(c: str) -> Column:
    return F.col(c).isNotNull() & (F.regexp_replace(F.col(c), _BLANK_EDGES, "") == "")


def split_profile(pairs: DataFrame, columns: list[str]) -> DataFrame:
    """One row per split: counts of rows, repeats, labels, missing and blank sentences, longest sentence.

    ``columns`` are the row's own columns (without ``split``); a repeat is a
    row equal to another in all of them.  Repeats are counted by first
    reducing to distinct whole rows, a shuffle spread by the row's hash.
    """
    distinct_rows = (pairs.groupBy("split", *columns).agg(F.count(F.lit(1)).alias("_copies"))
                     .groupBy("split").agg(F.count(F.lit(1)).alias("_distinct")))
    stats = pairs.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("idx").alias("distinct_idx"),
        F.sum((F.col("label") == 0).cast("long")).alias("label_0"),
        F.sum((F.col("label") == 1).cast("long")).alias("label_1"),
        F.sum((~F.coalesce(F.col("label").isin(0, 1), F.lit(False))).cast("long")).alias("label_other"),
        F.sum((F.col("sentence1").isNull() | F.col("sentence2").isNull()).cast("long")).alias("null_sentence"),
        F.sum((_blank("sentence1") | _blank("sentence2")).cast("long")).alias("blank_sentence"),
        F.max(F.greatest(F.length("sentence1"), F.length("sentence2"))).cast("int").alias("max_chars"))
    return (stats.join(distinct_rows, "split")
            .select("split", "rows", (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
                    "distinct_idx", "label_0", "label_1", "label_other", "null_sentence",
                    "blank_sentence", "max_chars"))


def target_word_stats(pairs: DataFrame) -> DataFrame:
    """Per split and normalised target word: rows, positives, negatives, positive rate."""
    agg = pairs.groupBy("split", normalised_word("word").alias("word")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("label") == 1).cast("long")).alias("positives"),
        F.sum((F.col("label") == 0).cast("long")).alias("negatives"))
    pos, neg = F.coalesce("positives", F.lit(0)), F.coalesce("negatives", F.lit(0))
    return agg.select("split", "word", "rows", pos.alias("positives"), neg.alias("negatives"),
                      F.try_divide(pos.cast("double"), pos + neg).alias("positive_rate"))


def _span_problem(sentence: str, start: str, end: str) -> Column:
    s, b, e = F.col(sentence), F.col(start), F.col(end)
    w = normalised_word("word")
    spanned = F.lower(F.substring(s, b + 1, e - b))
    stem = F.regexp_replace(w, "e$", "")
    forms = F.array(w, F.concat(w, F.lit("s")), F.concat(w, F.lit("d")), F.concat(w, F.lit("ed")),
                    F.concat(w, F.lit("ing")), F.concat(stem, F.lit("ing")))
    return (F.when(s.isNull() | b.isNull() | e.isNull(), F.lit("null"))
            .when(~((b >= 0) & (b < e) & (e <= F.length(s))), F.lit("out_of_range"))
            .when(~F.coalesce(F.array_contains(forms, spanned), F.lit(False)), F.lit("mismatch")))


def target_span_problems(pairs: DataFrame) -> DataFrame:
    """One row per (row, sentence) whose stored span does not point at the target word."""
    checks = F.array(
        F.struct(F.lit(1).alias("sentence_no"), _span_problem("sentence1", "start1", "end1").alias("problem")),
        F.struct(F.lit(2).alias("sentence_no"), _span_problem("sentence2", "start2", "end2").alias("problem")))
    return (pairs.select("split", "idx", F.inline(checks))
            .filter(F.col("problem").isNotNull())
            .select("split", "idx", F.col("sentence_no").cast("int"), "problem"))


def sentence_length_histogram(pairs: DataFrame, cap: int = 50) -> DataFrame:
    """Counts of sentences by number of white-space tokens (capped), per split and sentence number."""
    lengths = F.array(
        F.struct(F.lit(1).alias("sentence_no"), F.col("sentence1").alias("s")),
        F.struct(F.lit(2).alias("sentence_no"), F.col("sentence2").alias("s")))
    return (pairs.select("split", F.inline(lengths))
            .filter(F.col("s").isNotNull())
            .select("split", "sentence_no",
                    F.least(F.size(whitespace_pieces("s")), F.lit(cap)).alias("tokens"))
            .groupBy("split", F.col("sentence_no").cast("int").alias("sentence_no"),
                     F.col("tokens").cast("int").alias("tokens"))
            .agg(F.count(F.lit(1)).alias("sentences")))
