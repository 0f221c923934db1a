"""Context-tree scores against a plain recursive version of the same model."""

from __future__ import annotations

import math
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sentrel.llm import context_tree
from sentrel.llm.context_tree import DEPTH

# Made-up texts; the rows with an even id are learned from.
TEXTS = ["the cat sat on the mat", "mat the on sat cat the", "The cat\t\tsat on  the mat ", None, "", "a dog sat", "the cat sat on the mat",
         "unseen Wörter 词", " \n ", "cat"]


def decisions(text: str | None):
    """Context and earlier bits of each binary decision, with the bit that follows."""
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    data = b" " * DEPTH + "".join(w + " " for w in words).encode() + b"\n"
    for i in range(DEPTH, len(data)):
        bits = f"{data[i]:08b}"
        for k in range(8):
            yield data[i - DEPTH:i], bits[:k], int(bits[k])


def plain_scores(learned: list, scored: list) -> list[float]:
    counts, children = Counter(), {}
    for text in learned:
        for context, bits, bit in decisions(text):
            for depth in range(DEPTH + 1):
                node = context[DEPTH - depth:], bits
                counts[node, bit] += 1
                if depth:
                    children.setdefault((node[0][1:], bits), set()).add(node)

    def own(node) -> float:
        a, b = counts[node, 0], counts[node, 1]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    @cache
    def split(node) -> float:
        return sum(weighted(child) for child in children.get(node, ()))

    @cache
    def weighted(node) -> float:
        if len(node[0]) == DEPTH:
            return own(node)
        a, b = own(node), split(node)
        return max(a, b) + math.log1p(math.exp(-abs(a - b))) - math.log(2)

    def one(context: bytes, bits: str) -> float:
        p, rest = 0.0, 1.0
        for depth in range(DEPTH + 1):
            node = context[DEPTH - depth:], bits
            a, b = counts[node, 0], counts[node, 1]
            if a + b:
                share = 1.0 if depth == DEPTH else 1 / (1 + math.exp(split(node) - own(node)))
                p, rest = p + rest * share * (b + 0.5) / (a + b + 1), rest * (1 - share)
        return p / (1 - rest) if rest < 1 else 0.5

    return [sum(math.log10(one(c, bits) if bit else 1 - one(c, bits)) for c, bits, bit in decisions(text)) for text in scored]


@pytest.fixture
def texts(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)


def test_scores_equal_a_plain_version(texts):
    got = {r["doc_id"]: r["score"] for r in context_tree.score(texts, F.col("doc_id") % 2 == 0).collect()}
    assert [got[i] for i in range(len(TEXTS))] == pytest.approx(plain_scores(TEXTS[::2], TEXTS), abs=1e-6)
    assert got[0] == pytest.approx(got[2]) and got[0] > got[1] + 1  # the same words in another order


def test_tree_needs_fewer_rows_than_it_has_contexts(spark, monkeypatch):
    random = np.random.default_rng(1)  # made-up words
    texts = [(i, "".join(random.choice(list("abcdefgh "), 500))) for i in range(40)]
    sizes = {"corpus-counts": 0, "context-nodes": 0}

    def written(df, name):
        table = plain_written(df, name)
        if name in sizes:
            sizes[name] += table.count()
        return table

    plain_written = context_tree.written
    monkeypatch.setattr(context_tree, "written", written)
    context_tree.score(spark.createDataFrame(texts, "doc_id long, text string"), F.lit(True))
    assert 0 < sizes["context-nodes"] < sizes["corpus-counts"]


@pytest.mark.parametrize("size", [1, 4, 100])
def test_rows_of_a_stem_stay_together(size):
    stems = np.repeat([1, 2, 5, 6], [3, 1, 7, 2])
    table = pa.table({"stem": stems, "key": np.arange(len(stems))})
    parts = [keys for keys, in context_tree.whole_stems(iter(table.to_batches(max_chunksize=2)), size)]
    assert np.concatenate(parts).tolist() == list(range(len(stems)))
    assert sum(len(set(stems[keys])) for keys in parts) == 4


def test_without_training_texts_nothing_is_known(texts):
    for row in context_tree.score(texts, F.lit(False)).collect():
        assert (row["n_known"], row["train_tokens"], row["base_score"]) == (0, 0, 0)
        assert row["bits_per_byte"] == pytest.approx(8)


def test_hash_table_finds_each_key():
    keys = np.arange(0, 60_000, 3, dtype=np.int64) << 20
    values, missing = context_tree.HashTable(keys, keys / 7).find(np.concatenate([keys, keys + 1]))
    assert (values == np.concatenate([keys / 7, np.zeros(len(keys))])).all()
    assert (missing == np.arange(len(keys), 2 * len(keys))).all()


def test_blocks_join_without_a_seam(monkeypatch):
    data = np.frombuffer("one two  threeFour".encode(), "uint8")
    words = context_tree.find_words(data, np.array([0, 8, 8, len(data)]))
    text, bounds = context_tree.plain_texts(data, *words)
    pad = b" " * DEPTH
    assert text.tobytes() == pad + b"one two \n" + pad + b"\n" + pad + b"threefour \n" and bounds[-1] == len(text)
    whole = [k for _, _, keys in context_tree.context_keys(text, bounds) for k in keys]
    for size in (1, 3, 7):
        monkeypatch.setattr(context_tree, "BLOCK", size)
        assert whole == [k for _, _, keys in context_tree.context_keys(text, bounds) for k in keys]
