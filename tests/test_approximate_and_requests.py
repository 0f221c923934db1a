"""Jobs without reference SQL, against exact or brute-force computations on the odd tables and sf0.01."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sentrel.functions.text import pair_text, whitespace_tokens
from sentrel.plans import pairs, requests, tokens
from sentrel.sources.requests import read_requests
from sentrel.sources.splits import scan_split_dir
from sentrel.streaming import counts
from tests.conftest import data_dir
from tests.test_requests import brute_force

FOLDERS = ["odd", "sf0.01"]


def _requests(spark, folder):
    return read_requests(spark, f"{data_dir(folder)}/pair_requests.parquet").collect()


def _rank_ok(values, q, v, slack=0.01):
    n = len(values)
    return sum(x <= v for x in values) >= (q - slack) * n and sum(x < v for x in values) <= (q + slack) * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_tokens_within_five_percent(spark, folder):
    df = scan_split_dir(spark, data_dir(folder)).withColumn("text", pair_text())
    exact = {r.split: r.n for r in whitespace_tokens(df).select("split", F.explode("tokens").alias("t"))
             .groupBy("split").agg(F.count_distinct("t").alias("n")).collect()}
    for r in pairs.approx_distinct_tokens_per_split(spark, data_dir(folder)).collect():
        assert abs(r.distinct_tokens - exact[r.split]) <= 0.05 * exact[r.split]


@pytest.mark.parametrize("folder", FOLDERS)
def test_sentence_length_quantiles_rank_bound(spark, folder):
    rows = scan_split_dir(spark, data_dir(folder)).collect()
    values = defaultdict(list)
    for r in rows:
        values[r.split] += [len(s) for s in (r.sentence1, r.sentence2) if s is not None]
    for r in pairs.approx_sentence_length_quantiles(spark, data_dir(folder)).collect():
        assert r.chars in values[r.split]
        assert _rank_ok(values[r.split], r.q, r.chars)


@pytest.mark.parametrize("folder", FOLDERS)
def test_latency_quantiles_rank_bound(spark, folder):
    delays = defaultdict(list)
    for r in _requests(spark, folder):
        if r.sent_at is not None:
            delays[r.client_id].append((r.received_at - r.sent_at).total_seconds())
    out = requests.approx_request_latency_quantiles(spark, data_dir(folder)).collect()
    assert {r.client_id for r in out} == set(delays)
    for r in out:
        assert r.rows == len(delays[r.client_id])
        assert _rank_ok(delays[r.client_id], r.q, r.delay_seconds)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_clients_daily_within_five_percent(spark, folder):
    by_day = defaultdict(list)
    for r in _requests(spark, folder):
        by_day[r.received_at.date()].append(r.client_id)
    out = counts.approx_distinct_clients_daily(spark, data_dir(folder)).collect()
    assert {r.day for r in out} == set(by_day)
    for r in out:
        assert r.requests == len(by_day[r.day])
        exact = len(set(by_day[r.day]))
        assert abs(r.clients - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_tokens_bounds(spark, folder):
    train = spark.read.parquet(f"{data_dir(folder)}/train_pairs.parquet").withColumn("text", pair_text())
    occ = Counter(t for r in whitespace_tokens(train).select("tokens").collect() for t in r.tokens)
    total = sum(occ.values())
    got = {r.token: r.share for r in tokens.approx_heavy_tokens(spark, data_dir(folder)).collect()}
    for t, c in occ.items():
        if c >= 0.01 * total:
            assert t in got
        if c < 0.009 * total:
            assert t not in got
    for t, share in got.items():
        assert abs(share - occ[t] / total) <= 0.001


@pytest.mark.parametrize("folder", FOLDERS)
def test_request_summaries_match_brute_force(spark, folder):
    rows = _requests(spark, folder)
    decoded = {r.request_seq: brute_force(r.body) for r in rows}
    outcome = Counter()
    outcome_clients = defaultdict(set)
    per_client = defaultdict(lambda: [0, set(), 0, None, None])
    pair_counts = Counter()
    pair_clients = defaultdict(set)
    for r in rows:
        s1, s2, err = decoded[r.request_seq]
        key = err or "accepted"
        outcome[key] += 1
        outcome_clients[key].add(r.client_id)
        c = per_client[r.client_id]
        c[0] += 1
        if r.request_id is not None:
            c[1].add(r.request_id)
        c[2] += err is not None
        c[3] = r.received_at if c[3] is None else min(c[3], r.received_at)
        c[4] = r.received_at if c[4] is None else max(c[4], r.received_at)
        if err is None:
            pair_counts[(s1, s2)] += 1
            pair_clients[(s1, s2)].add(r.client_id)
    got = {r.outcome: (r.requests, r.distinct_clients)
           for r in requests.request_rejections_by_reason(spark, data_dir(folder)).collect()}
    assert got == {k: (v, len(outcome_clients[k])) for k, v in outcome.items()}
    summary = {r.client_id: (r.requests, r.distinct_ids, r.rejected, r.first_received, r.last_received)
               for r in requests.client_request_summary(spark, data_dir(folder)).collect()}
    assert summary == {k: (v[0], len(v[1]), v[2], v[3], v[4]) for k, v in per_client.items()}
    ranked = sorted(pair_counts.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:20]
    top = [(r.rank, r.sentence1, r.sentence2, r.requests, r.clients)
           for r in requests.top_requested_pairs(spark, data_dir(folder)).orderBy("rank").collect()]
    assert top == [(i + 1, k[0], k[1], n, len(pair_clients[k])) for i, (k, n) in enumerate(ranked)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_known_labels_match_brute_force(spark, folder):
    labelled = defaultdict(set)
    for split in ("train", "validation", "test"):
        for r in spark.read.parquet(f"{data_dir(folder)}/{split}_pairs.parquet").collect():
            if r.sentence1 is not None and r.sentence2 is not None:
                labelled[(r.sentence1, r.sentence2)].add((split, r.idx, r.label))
    expected = set()
    for r in _requests(spark, folder):
        s1, s2, err = brute_force(r.body)
        if err is None:
            expected |= {(r.request_seq, *m) for m in labelled.get((s1, s2), ())}
    got = [tuple(r) for r in requests.requests_with_known_labels(spark, data_dir(folder)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected


def test_parse_requests_job_matches_brute_force(spark):
    got = {r.request_seq: (r.sentence1, r.sentence2, r.error)
           for r in requests.parse_requests(spark, data_dir("odd")).collect()}
    rows = _requests(spark, "odd")
    assert got == {r.request_seq: brute_force(r.body) for r in rows}
    assert json.dumps(sorted(Counter(v[2] for v in got.values() if v[2]).items()))
