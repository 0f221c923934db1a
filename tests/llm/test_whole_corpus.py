"""Manifest, source mix and spelling variants against plain Python versions, on made-up rows with odd cases."""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sentrel.llm import manifest, mixing, spelling
from sentrel.llm.order import running_totals

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, at long, size long, word string"


def rows() -> list[tuple]:
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "x" * 40_000, "a b " * 9_000] + [" ".join("w" * rng.randint(1, 9) for _ in range(n)) for n in range(60)]
    out = [(i, [None, "", "é", "b", "B"][min(i % 9, 4)], [None, "", "en", "de"][min(i % 13, 3)], i if i % 5 else None, t)
           for i, t in enumerate(texts)]
    return [(*r, "clash", 1, 2, "three") for r in out + [(99, "solo", "solo", 1, "only one"), out[7], out[7]]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_running_totals_cross_ranges(spark):
    given = spark.range(1000).select(F.when(F.col("id") % 5 > 0, "hot").otherwise(F.concat(F.lit("g"), F.col("id") % 7)).alias("g"), "id")
    found = {r["id"]: r["before"] for r in running_totals(given, "g", ["id"], F.col("id") + 1).collect()}
    sums = defaultdict(int)
    for row in sorted(given.collect(), key=lambda r: r["id"]):
        assert found[row["id"]] == sums[row["g"]]
        sums[row["g"]] += row["id"] + 1


def hexed(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(nodes: list[str], arity: int) -> str:
    while len(nodes) > 1:
        nodes = [hexed("".join(nodes[i:i + arity])) for i in range(0, len(nodes), arity)]
    return nodes[0]


@pytest.mark.parametrize("arity", [2, 3])
def test_manifest_proves_each_document(docs, arity):
    found = manifest.manifest(docs, carry=("size",), arity=arity).withColumns({
        "again": manifest.fold(F.col("leaf"), F.col("path")), "other": manifest.fold(F.sha2(F.lit("x"), 256), F.col("path"))}).collect()
    by_lang = defaultdict(list)
    for r in rows():
        by_lang[r[2]].append((r[0], hexed("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[1], r[2], r[3], r[4])))))
    langs = sorted(by_lang, key=lambda v: (v is not None, v or ""))
    subroots = {lang: plain_root([leaf for _, leaf in sorted(by_lang[lang])], arity) for lang in langs}
    root = plain_root([subroots[lang] for lang in langs], arity)
    assert sorted((r["doc_id"], r["leaf"], r["subroot"]) for r in found) == sorted(
        (i, leaf, subroots[lang]) for lang, leaves in by_lang.items() for i, leaf in leaves)
    assert all(r["root"] == r["again"] == root != r["other"] and r["size"] == 2 for r in found)


def test_manifest_of_one_or_no_document(docs, empty):
    assert manifest.manifest(empty).count() == 0
    only = manifest.manifest(docs.where("doc_id = 99")).first()
    assert only["leaf"] == only["subroot"] == only["root"] and only["path"].strip(",") == ""


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 5, "c": 40, "d": 1000}, {"a": 7}, {"a": 0, "b": 0}, {"a": 0, "b": 3}])
def test_targets_share_all_words(spark, sizes):
    found = mixing.targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes))}
    share, left = dict.fromkeys(sizes, 0.0), float(sum(sizes.values()))
    while left > 1e-9:  # hand the excess on until none is above
        open_ = [s for s in sizes if share[s] < 3 * sizes[s]]
        part = left / sum(weight[s] for s in open_)
        for s in open_:
            share[s] += part * weight[s]
        left = sum(max(0.0, share[s] - 3 * sizes[s]) for s in sizes)
        share = {s: min(v, 3.0 * sizes[s]) for s, v in share.items()}
    assert {r["source"]: r["target"] for r in found} == pytest.approx(share)


def test_mix_meets_targets_with_disjoint_blocks(docs, empty):
    assert mixing.mix(empty)[1].count() == 0
    tables = [mixing.mix(docs.repartition(n), block_words=50, shard_blocks=16, seed=4) for n in (1, 7)]
    marked, pieces = (t.toPandas() for t in tables[0])
    words = [len((r[4] or "").split()) for r in rows()]
    assert sorted(marked["size"]) == sorted(words) and len(marked) == len(words)
    sums = pieces.groupby("source")["length"].sum()
    for source, group in marked.groupby("source"):
        assert sums.get(source, 0) == round(group["target"].iloc[0])
    size = marked[marked["size"] > 0].set_index(["source", "begin"])["size"]
    reads = defaultdict(Counter)
    for p in pieces.itertuples():
        assert 0 <= p.start < p.start + p.length <= size[p.source, p.begin]
        reads[p.source, p.begin].update(range(p.start, p.start + p.length))
    per_source = defaultdict(set)
    for (source, _), times in reads.items():
        assert max(times.values()) <= 3
        per_source[source].update(times.values())
    assert all(max(times) - min(times) <= 1 for times in per_source.values())  # no word is read twice before all are once
    shards = pieces.groupby("shard")
    assert len(shards) > 10 and all(sorted(g["position"]) == list(range(len(g))) for _, g in shards)
    assert shards["source"].nunique().median() > 1
    again = tables[1][1].toPandas()
    keys = ["shard", "position"]
    assert pieces.sort_values(keys).reset_index(drop=True).equals(again.sort_values(keys).reset_index(drop=True))


def test_shard_quotas_are_exact(spark):
    given = {"a": 5000, "b": 1, "c": 700}
    found = mixing.shard_quotas(spark.createDataFrame(list(given.items()), "source string, blocks long"), shard_blocks=7).toPandas()
    assert found.groupby("source")["blocks"].sum().to_dict() == given
    assert set(found.groupby("shard")["blocks"].sum()) <= {6, 7} and found["shard"].nunique() == -(-5701 // 7)
    one = found[found["source"] == "a"].sort_values("shard")
    assert (one["first"].to_numpy() == one["blocks"].cumsum().to_numpy() - one["blocks"].to_numpy()).all()


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> dict[str, tuple]:
    out = {}
    for w, n in counts.items():
        near = [v for v in counts if one_edit(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        form = best if best and counts[best] >= 5 * n else None
        out[w] = (form, n, len(near), counts[form] if form else None)
    for w, (form, *rest) in list(out.items()):
        root = w
        while out[root][0]:
            root = out[root][0]
        out[w] = (form, root, *rest)
    return out


def some_words() -> dict[str, int]:
    rng = random.Random(8)
    words = {"".join(rng.choices("abé", k=rng.choice((6, 7, 7, 8, 12)))) for _ in range(700)} | {"z" * 400, "z" * 401, "×÷ÿßab"}
    return {w: rng.choice((5, 6, 24, 25, 26, 125, 130, 700)) for w in sorted(words)}


@pytest.mark.parametrize("cell", [20_000, 40])
def test_spelling_variants(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL", cell)
    monkeypatch.setattr(spelling, "SAMPLE", (20 * cell, 20 * cell))
    counts = some_words()
    given = spark.createDataFrame([*counts.items(), ("seldom", 4), ("short", 99)], "word string, n int")
    found = spelling.variants(given.select("word", F.explode(F.sequence(F.lit(1), "n")))).collect()
    assert {r["word"]: tuple(r[1:]) for r in found} == plain_variants(counts) and len(found) == len(counts)


def test_cells_send_each_word_to_all_cells_it_needs():
    words = list(some_words())
    cells = spelling.Cells(words[::3], 40)
    home, seen = {}, defaultdict(set)
    for _, group in itertools.groupby(sorted(words, key=len), len):
        group = list(group)
        for some, cell, own in cells.visits(pa.array(group)):
            for i in np.asarray(some):
                seen[group[i]].add(cell)
                if own:
                    assert group[i] not in home
                    home[group[i]] = cell
    assert len(set(home.values())) > 20 and home.keys() == set(words)
    assert all(home[b] in seen[a] for a in words for b in words if one_edit(a, b))


def test_words_of_odd_documents(docs, empty):
    assert spelling.variants(spelling.words_of(empty)).count() == 0
    texts = [("ÀBCdefg hij", 1), (None, 2), ("", 3), ("naïvely-ABCDEF1abcdef", 4)]
    found = spelling.words_of(docs.sparkSession.createDataFrame(texts, "text string, doc_id long")).collect()
    assert sorted(r["word"] for r in found) == ["abcdef", "abcdef", "naïvely", "Àbcdefg"]
