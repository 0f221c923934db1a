"""Streaming jobs: restarts neither lose nor repeat rows, and streams agree with batch results."""

from __future__ import annotations

import json
import os
import re

from pyspark.sql import functions as F

from sentrel.operators.hashed import HashedModel, fit_hashed
from sentrel.plans.models import load_model, save_model
from sentrel.sources.requests import read_requests, request_stream
from sentrel.sources.splits import read_split
from sentrel.streaming import counts, scoring, upsert
from sentrel.streaming.sinks import read_or_empty, run_to_end, write_batch
from tests.conftest import as_bag, data_dir


def _land(spark, folder: str, parts: list[int], total_parts: int = 3) -> None:
    """Write the odd request log into ``folder`` as numbered files, request_seq order."""
    reqs = read_requests(spark, os.path.join(data_dir("odd"), "pair_requests.parquet"))
    bounds = reqs.agg(F.min("request_seq"), F.max("request_seq")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // total_parts + 1
    for p in parts:
        chunk = reqs.filter((F.col("request_seq") >= lo + p * step) & (F.col("request_seq") < lo + (p + 1) * step))
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"_stage{p}"))
        staged = [f for f in os.listdir(os.path.join(folder, f"_stage{p}")) if f.endswith(".parquet")]
        os.rename(os.path.join(folder, f"_stage{p}", staged[0]), os.path.join(folder, f"part{p}.parquet"))


def _model(spark, scratch):
    train = read_split(spark, data_dir("odd"), "train")
    path = os.path.join(scratch, "model")
    save_model(fit_hashed(train, max_iter=20), path)
    return path


def test_scorer_restart_matches_batch(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    model_path = _model(spark, scratch)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _land(spark, landing, [0, 1])
    stream = request_stream(spark, landing, "part*.parquet", max_files_per_trigger=1)
    run_to_end(scoring.start_scorer(stream, model_path, out, ckpt))
    _land(spark, landing, [2])
    stream = request_stream(spark, landing, "part*.parquet", max_files_per_trigger=1)
    run_to_end(scoring.start_scorer(stream, model_path, out, ckpt))
    got = scoring.scorer_results(spark, out)
    members = {tuple(json.loads(r["response"])) for r in spark.read.parquet(f"{out}/responses").collect()}
    assert members == {("sentence1", "sentence2", "prediction")}
    reqs = read_requests(spark, os.path.join(data_dir("odd"), "pair_requests.parquet"))
    expected = scoring.score_requests(HashedModel(load_model(model_path)), reqs).select(
        "request_seq", "sentence1", "sentence2", "prediction", "error")
    assert got.count() == reqs.count()
    assert as_bag(got.collect()) == as_bag(expected.collect())


def test_dedup_restart_matches_batch(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _land(spark, landing, [0])
    for q in counts.start_dedup(request_stream(spark, landing, "part*.parquet", 1), out, ckpt):
        run_to_end(q)
    _land(spark, landing, [1, 2])
    for q in counts.start_dedup(request_stream(spark, landing, "part*.parquet", 1), out, ckpt):
        run_to_end(q)
    got = as_bag(counts.dedup_results(spark, out).collect())
    rows = read_requests(spark, os.path.join(data_dir("odd"), "pair_requests.parquet")).collect()
    first = {}
    kept = []
    for r in rows:
        if r.request_id is None:
            kept.append((r.request_seq, r.request_id, r.client_id, r.received_at))
        elif r.request_id not in first or (r.received_at, r.request_seq) < first[r.request_id][:2]:
            first[r.request_id] = (r.received_at, r.request_seq, r.client_id)
    kept += [(seq, rid, client, at) for rid, (at, seq, client) in first.items()]
    assert got == as_bag(kept)
    ids = [g[1] for g in got if g[1] is not None]
    assert len(ids) == len(set(ids))


def test_hourly_counts_with_late_batches(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _land(spark, landing, [2, 0, 1])
    q = counts.start_hourly_counts(spark, request_stream(spark, landing, "part*.parquet", 1), out, ckpt)
    run_to_end(q)
    got = as_bag(counts.hourly_results(spark, out).collect())
    from sentrel.functions.requests import decode_requests
    reqs = decode_requests(read_requests(spark, os.path.join(data_dir("odd"), "pair_requests.parquet")))
    expected = (reqs.filter(F.col("sent_at").isNotNull())
                .groupBy(F.date_trunc("hour", "sent_at").alias("window_start"))
                .agg(F.count(F.lit(1)), F.sum(F.col("error").isNull().cast("long")),
                     F.count_distinct("client_id")))
    assert got == as_bag(expected.collect())


def _responses(spark, rows):
    return spark.createDataFrame(rows, "request_id string, received_at string, request_seq long, "
                                       "sentence1 string, sentence2 string, prediction string") \
        .withColumn("received_at", F.to_timestamp("received_at"))


def _files(folder: str) -> dict[str, float]:
    return {os.path.join(at, f): os.path.getmtime(os.path.join(at, f)) for at, _, names in os.walk(folder) for f in names
            if f.endswith(".parquet")}


def test_upserts_keep_the_newest_and_rewrite_nothing(spark, scratch):
    table = os.path.join(scratch, "table")
    first = _responses(spark, [("r1", "2026-02-01 00:00:01", 1, "a", "b", "Related"),
                               ("r3", "2026-02-01 00:00:09", 5, "e", None, "Related")])
    second = _responses(spark, [("r1", "2026-02-01 00:00:05", 7, "a", "b", "Related"),
                                ("r2", "2026-02-01 00:00:02", 2, "c", "d", "Not Related"),
                                ("r2", "2026-02-01 00:00:02", 3, "c", "d", "Related"),
                                ("r3", "2026-02-01 00:00:08", 9, "e", "older", "Related")])
    expected = as_bag([("r1", 7, "a", "b", "Related"), ("r2", 3, "c", "d", "Related"), ("r3", 5, "e", None, "Related")])
    assert upsert.compact(spark, table) is None and upsert.responses_table(spark, table).count() == 0
    upsert.merge_responses(table, first, 0)
    before = _files(table)
    upsert.merge_responses(table, second, 1)
    assert before.items() <= _files(table).items()
    assert as_bag(upsert.responses_table(spark, table).collect()) == expected
    upsert.merge_responses(table, second, 1)  # the batch runs again after a failure
    assert as_bag(upsert.responses_table(spark, table).collect()) == expected
    assert upsert.compact(spark, table) == 1 and upsert.compact(spark, table) is None
    os.makedirs(os.path.join(table, "snapshots", "upto=9"))  # left behind by a compaction that failed
    upsert.merge_responses(table, _responses(spark, [("r2", "2026-02-02 00:00:00", 11, "n", "d", "Related")]), 2)
    assert as_bag(upsert.responses_table(spark, table).collect()) == as_bag(
        [("r1", 7, "a", "b", "Related"), ("r2", 11, "n", "d", "Related"), ("r3", 5, "e", None, "Related")])


def test_upserts_survive_a_restart(spark, scratch):
    landing, table = os.path.join(scratch, "landing"), os.path.join(scratch, "table")
    os.makedirs(landing)
    model_path = _model(spark, scratch)
    for parts in ([0, 1], [2]):
        _land(spark, landing, parts)
        run_to_end(upsert.start_upserts(request_stream(spark, landing, "part*.parquet", 1), model_path, table))
        upsert.compact(spark, table)
    reqs = read_requests(spark, os.path.join(data_dir("odd"), "pair_requests.parquet"))
    scored = scoring.score_requests(HashedModel(load_model(model_path)), reqs).filter("error IS NULL AND request_id IS NOT NULL")
    kept = {}
    for r in sorted(scored.collect(), key=lambda r: (r.received_at, r.request_seq)):
        kept[r.request_id] = (r.request_id, r.request_seq, r.sentence1, r.sentence2, r.prediction)
    assert as_bag(upsert.responses_table(spark, table).collect()) == as_bag(kept.values())


def test_hourly_counts_read_only_touched_days(spark, scratch):
    out = os.path.join(scratch, "hour_clients")
    for batch_id, days in enumerate((["20260201", "20260202"], ["20260203"], ["20260202"])):
        rows = [(day, f"2026-02-0{day[-1]} 05:00:00", f"c{batch_id}", 1, 1) for day in days]
        write_batch(spark.createDataFrame(rows, "day_key string, window_start string, client_id string, requests long, accepted long")
                    .withColumn("window_start", F.to_timestamp("window_start")), out, batch_id, ("day_key",))
    touched = counts.touched_hours(read_or_empty(spark, out, counts.HOUR_PAIRS_SCHEMA), 2)
    assert sorted((r.day_key, r.client_id) for r in touched.collect()) == [("20260202", "c0"), ("20260202", "c2")]
    plan = touched._jdf.queryExecution().executedPlan().toString()
    assert any("day_key" in filters and "20260202" in filters for filters in re.findall(r"PartitionFilters: \[(.*?)\]", plan))


def test_late_rows_are_listed_not_counted(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    files = [["01:10", "01:50", "02:05", None], ["01:59", "02:20", "03:11"], ["01:30", "02:59", "03:00", "05:00"], ["03:30", "05:10"]]
    latest, seq, late, counted = None, 0, [], {}
    for i, times in enumerate(files):  # two files, a stop, two more
        rows = []
        for at in times:
            seq += 1
            rows.append((seq, f"r{seq}", "c", f"2026-02-01 {at}:00" if at else None, '{"sentence1": "a", "sentence2": "b"}'))
            if at:
                hour, minutes = int(at[:2]), int(at[:2]) * 60 + int(at[3:])
                if latest is not None and (hour + 1) * 60 <= latest - 10:
                    late.append(seq)
                else:
                    counted[hour] = counted.get(hour, 0) + 1
        latest = max([latest or 0] + [int(t[:2]) * 60 + int(t[3:]) for t in times if t])
        stage = os.path.join(scratch, f"stage{i}")
        (spark.createDataFrame(rows, "request_seq long, request_id string, client_id string, sent_at string, body string")
         .withColumn("sent_at", F.to_timestamp("sent_at")).withColumn("received_at", F.col("sent_at")).coalesce(1).write.parquet(stage))
        name = next(f for f in os.listdir(stage) if f.endswith(".parquet"))
        os.rename(os.path.join(stage, name), os.path.join(landing, f"part{i}.parquet"))
        if i % 2:
            run_to_end(counts.start_watermarked_counts(request_stream(spark, landing, "part*.parquet", 1), out, ckpt))
    assert late and [r.request_seq for r in counts.too_late(spark, out).orderBy("request_seq").collect()] == late
    closed = {r.window_start.hour: (r.window_end.hour, r.requests, r.accepted) for r in counts.closed_hours(spark, out).collect()}
    assert closed == {h: (h + 1, n, n) for h, n in counted.items() if (h + 1) * 60 <= latest - 10}
