"""Jobs around the two models, recomputed in plain Python from the models' own weights and scores."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import os
import shutil
import subprocess
import sys

import numpy as np
import pytest

from sentrel.operators import hashed
from sentrel.plans import cross_validation, drift, hashed_model, models, serving, tokens
from sentrel.streaming import scoring
from tests.conftest import data_dir

DATA = data_dir("odd")


def auc(scores: list[float], labels: list[int]) -> float | None:
    """Share of pairs of a positive and a negative that are in order, ties half."""
    pos, neg = ([s for s, y in zip(scores, labels) if y == v] for v in (1, 0))
    if not pos or not neg:
        return None
    neg = np.sort(neg)
    return float(np.mean((np.searchsorted(neg, pos, "left") + np.searchsorted(neg, pos, "right")) / 2) / len(neg))


@pytest.fixture(scope="module")
def pairs(spark):
    return {s: spark.read.parquet(f"{DATA}/{s}_pairs.parquet").collect() for s in ("train", "validation", "test")}


@pytest.fixture(scope="module")
def margins(spark):
    """Margin of a text's hash buckets under the exported weights, without the model."""
    rows = hashed_model.hashed_model_coefficients(spark, DATA).collect()
    weights = {r.bucket: r.weight for r in rows}
    idf = {r.bucket: r.idf for r in hashed_model.hashed_idf_weights(spark, DATA).collect()}
    assert len(rows) == 1001 and {r.bucket: r.doc_freq for r in rows if r.bucket == 7}.keys() == {7}

    def margin(buckets: dict[int, int]) -> float:
        return weights[None] + sum(n * idf[b] * weights[b] for b, n in buckets.items())
    return margin


def buckets_of(spark, texts: list[str]) -> dict[str, dict[int, int]]:
    words = {t: t.lower().rstrip(" \t\n\r\f\v") for t in texts}
    parts = {t: (w.replace("\t", " ").replace("\n", " ").replace("\r", " ").replace("\f", " ").replace("\v", " ").split(" ")
                 if w or not t else []) for t, w in words.items()}
    every = sorted({p for ps in parts.values() for p in ps})
    table = tokens.with_bucket(spark.createDataFrame([(t,) for t in every], "token string")).collect()
    bucket = {r.token: r.bucket for r in table}
    return {t: collections.Counter(bucket[p] for p in ps) for t, ps in parts.items()}


def joined(row) -> str:
    return " ".join(s for s in (row.sentence1, row.sentence2) if s is not None)


def test_scores_follow_from_the_exported_weights(spark, pairs, margins):
    buckets = buckets_of(spark, sorted({joined(r) for s in ("validation", "test") for r in pairs[s]}))
    want = collections.Counter((r.idx, r.label, round(margins(buckets[joined(r)]), 5)) for r in pairs["validation"])
    found = hashed_model.hashed_model_scores(spark, DATA).collect()
    assert collections.Counter((r.idx, r.label, round(r.margin, 5)) for r in found) == want
    assert all(r.predicted_label == (r.margin > 0) and r.probability == pytest.approx(1 / (1 + math.exp(-r.margin))) for r in found)
    verdicts = hashed_model.predict_pairs_table(spark, DATA).collect()
    assert collections.Counter(tuple(r) for r in verdicts) == collections.Counter(
        (r.idx, r.sentence1, r.sentence2, "Related" if margins(buckets[joined(r)]) > 0 else "Not Related") for r in pairs["test"])
    shown = hashed_model.validation_predictions(spark, DATA).collect()
    assert collections.Counter((r.idx, r.label, r.prediction) for r in shown) == collections.Counter(
        (r.idx, r.label, r.predicted_label) for r in found)
    again = hashed_model.model_save_reload_scores(spark, DATA).collect()
    assert len(again) == len(found) and all(r.same and r.margin == r.margin_reloaded for r in again)


def test_reports_follow_from_the_scores(spark, pairs):
    used = [r for r in hashed_model.hashed_model_scores(spark, DATA).collect() if r.label in (0, 1)]
    report = {r.label: r for r in hashed_model.hashed_validation_report(spark, DATA).collect()}
    for label in (0, 1):
        hits = sum(r.label == r.predicted_label == label for r in used)
        assert report[label].support == sum(r.label == label for r in used)
        assert report[label].recall == pytest.approx(hits / report[label].support)
        assert report[label].precision == pytest.approx(hits / max(1, sum(r.predicted_label == label for r in used)))
    by_word = hashed_model.per_word_validation_accuracy(spark, DATA).collect()
    assert sum(r.rows for r in by_word) == len(used) and len({r.word for r in by_word}) == len(by_word)
    assert sum(r.rows * r.accuracy for r in by_word) == pytest.approx(sum(r.label == r.predicted_label for r in used))
    binned = {r.split: r for r in hashed_model.auc_margin_binned(spark, DATA).collect()}
    exact = auc([r.margin for r in used], [r.label for r in used])
    assert binned["validation"].auc_exact == pytest.approx(exact) and abs(binned["validation"].auc_binned - exact) < 0.01
    trained = {r.split: r for r in hashed_model.train_hashed_model(spark, DATA).collect()}
    assert trained["validation"].rows_scored == len(used) and trained["validation"].auc == pytest.approx(exact, abs=0.02)


def test_penalties_share_features_but_not_fits(spark):
    rows = hashed_model.reg_param_sweep(spark, DATA, (0.0, 1.0)).collect()
    train = spark.read.parquet(f"{DATA}/train_pairs.parquet")
    alone = hashed.HashedModel(hashed.fit_hashed(train, reg_param=1.0))
    val = spark.read.parquet(f"{DATA}/validation_pairs.parquet").filter("label IN (0, 1)")
    scores = alone.score(val).collect()
    assert rows[1].auc == pytest.approx(auc([r.margin for r in scores], [r.label for r in scores]))
    assert rows[0].iterations > rows[1].iterations


def test_saved_models_are_loaded_not_fitted_again(spark, monkeypatch):
    path = models.hashed_model_path(spark, DATA)
    monkeypatch.setattr(models, "fit_hashed", None)
    monkeypatch.setattr(models, "fit_vocab", None)
    assert models.hashed_model_path(spark, DATA) == path and models.is_saved(spark, path)
    answered = serving.answer_request_log(spark, DATA).collect()
    streamed = {r.request_seq: r for r in scoring.score_request_stream(spark, DATA).collect()}
    assert len(answered) == len(streamed) == spark.read.parquet(f"{DATA}/pair_requests.parquet").count()
    for r in answered:
        other = streamed[r.request_seq]
        assert (r.status == 200) == (other.error is None)
        assert (json.loads(r.response) if r.response else None) == (
            None if other.error else {c: other[c] for c in ("sentence1", "sentence2", "prediction")})
    with pytest.raises(TypeError):  # another training table has no model yet
        models.hashed_model_path(spark, data_dir("sf0.001"))


def test_half_written_model_is_not_used(spark, scratch):
    model = models.hashed_model(spark, DATA).model
    model.write().save(f"{scratch}/model")
    assert not models.is_saved(spark, f"{scratch}/model")
    models.save_model(model, f"{scratch}/model")
    assert models.is_saved(spark, f"{scratch}/model")


def test_second_application_gives_the_same_answers(spark, scratch):
    model_path = models.hashed_model_path(spark, DATA)
    args = ["--model", model_path, "--requests", f"{DATA}/pair_requests.parquet", "--output", f"{scratch}/answers"]
    code = "import sys; from sentrel.plans import models, serving; models.fit_hashed = None; serving.main(sys.argv[1:])"
    done = subprocess.run([sys.executable, "-c", code, *args], cwd=os.path.dirname(os.path.dirname(__file__)),
                          capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    own = serving.answer_requests(spark, model_path, f"{DATA}/pair_requests.parquet", f"{scratch}/own")
    other = spark.read.parquet(f"{scratch}/answers")
    assert own.count() and own.exceptAll(other).isEmpty() and other.exceptAll(own).isEmpty()


def test_stream_and_batch_agree_and_differences_show(spark):
    rows = scoring.stream_batch_agreement(spark, DATA).collect()
    assert rows and all(r.same and r.streamed == r.batch for r in rows)
    one = spark.createDataFrame([(1, "Related"), (2, "Related"), (3, "Related")], "request_seq long, prediction string")
    two = spark.createDataFrame([(1, "Related"), (2, "Not Related"), (4, "Related")], "request_seq long, prediction string")
    found = {r.request_seq: tuple(r)[1:] for r in scoring.compare_answers(one, two).collect()}
    assert found == {1: ("Related", "Related", True), 2: ("Related", "Not Related", False), 3: ("Related", None, False),
                     4: (None, "Related", False)}


def test_cross_validation_keeps_words_apart(spark):
    rows = [(i, f"{w} sits here", f"{w} runs {i % 3}", i % 2, f" {w.upper()}\t" if i % 2 else w)
            for i in range(120) for w in ("a", "and", "line", "über", "b", "c")]
    rows += [(999, "x", "y", 1, None), (998, "x", "y", -1, "a"), (997, None, "y", 0, None)]
    given = spark.createDataFrame(rows, "idx long, sentence1 string, sentence2 string, label long, word string")
    folds = cross_validation.with_fold(given).select("word", "fold").distinct().collect()
    assert len({r.word for r in folds}) == len(folds) == 7
    assert {r.word: r.fold for r in folds}["a"] == 467 % 5 and {r.word: r.fold for r in folds}["and"] == 891 % 5
    found = cross_validation.cross_validate(given, max_iter=5).collect()
    assert sum(r.rows for r in found) == 722 and sum(r.words for r in found) == 7 and sum(r.positives for r in found) == 361
    assert all(0 <= r.auc <= 1 and 0 <= r.accuracy <= 1 for r in found)
    alone = cross_validation.cross_validate(given.filter("word = 'a'")).collect()
    assert [(r.fold, r.rows, r.auc, r.accuracy) for r in alone] == [(2, 60, None, None)]


def test_feature_drift_of_hand_worked_days(spark):
    train = spark.createDataFrame([("a", "a", 1), ("b", "b", 0)], "sentence1 string, sentence2 string, label long")
    day = [dt.date(2026, 2, i) for i in range(1, 6)]
    asked = [(day[0], "a b", "a b"), (day[1], "zebra", "quagga"), (day[2], "a", "zebra"), (day[3], "", ""), (day[4], " ", "\t")]
    found = {r.day: r for r in drift.feature_drift(spark.createDataFrame(asked, "day date, sentence1 string, sentence2 string"), train).collect()}
    assert [(found[d].accepted, found[d].tokens, found[d].unseen_tokens) for d in day] == [(1, 4, 0), (1, 2, 2), (1, 2, 1), (1, 0, 0), (1, 0, 0)]
    assert found[day[0]].divergence == pytest.approx(0) and found[day[1]].divergence == pytest.approx(1)
    assert found[day[2]].divergence == pytest.approx(0.5)  # half of each side is shared
    assert found[day[3]].divergence is None
    none = drift.feature_drift(spark.createDataFrame(asked, "day date, sentence1 string, sentence2 string"), train.filter("false"))
    assert {r.divergence for r in none.collect()} == {None}


def test_client_history_excludes_the_day_itself(spark):
    rows = [(c, dt.date(2026, 2, d), "Related" if (d + i) % 3 else "Not Related")
            for c, d, n in (("x", 1, 3), ("x", 2, 1), ("x", 9, 5), ("y", 2, 2)) for i in range(n)]
    found = serving.drift_by_client(spark.createDataFrame(rows, "client_id string, day date, prediction string")).collect()
    assert len(found) == 4
    for r in found:
        own = [p == "Related" for c, d, p in rows if c == r.client_id and d == r.day]
        old = [p == "Related" for c, d, p in rows if c == r.client_id and d < r.day]
        assert (r.accepted, r.history_accepted) == (len(own), len(old)) and r.related_share == pytest.approx(np.mean(own))
        assert r.history_share == (pytest.approx(np.mean(old)) if old else None)
        assert r.change == (pytest.approx(np.mean(own) - np.mean(old)) if old else None)


def test_unlabelled_pairs_ignore_case_order_and_spacing(spark):
    asked = spark.createDataFrame([("Big  cat", "dog ", "c1"), ("DOG", "big cat", "c2"), ("known", "pair", "c1"), ("", "x", "c1"), ("", "x", "c1")],
                                  "sentence1 string, sentence2 string, client_id string")
    labelled = spark.createDataFrame([("Pair", " known"), (None, "x")], "sentence1 string, sentence2 string")
    found = {tuple(r) for r in serving.unlabelled_pairs(asked, labelled).collect()}
    assert found == {("big cat", "dog", 2, 2), ("", "x", 2, 1)}
    scored = serving.score_unlabelled_pairs(spark, DATA).collect()
    assert scored and all(0 < r.p_related < 1 and r.sentence_a <= r.sentence_b for r in scored)
    assert len({(r.sentence_a, r.sentence_b) for r in scored}) == len(scored)
