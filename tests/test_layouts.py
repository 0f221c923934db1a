"""Results that must not depend on file layout, time zone or how clean the data is."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from sentrel.functions.requests import decode_requests
from sentrel.plans.pairs import validate_pairs
from sentrel.streaming import counts
from tests.conftest import as_bag, data_dir


def test_stream_reads_a_folder_of_part_files_like_one_file(spark, scratch):
    source = data_dir("sf0.001")
    spark.read.parquet(f"{source}/pair_requests.parquet").repartition(3).write.parquet(f"{scratch}/pair_requests.parquet")
    one = counts.dedup_requests_by_id(spark, source).collect()
    assert one and as_bag(one) == as_bag(counts.dedup_requests_by_id(spark, scratch).collect())


def test_utc_days_hold_in_another_time_zone(spark):
    source = data_dir("sf0.001")
    utc = as_bag(counts.approx_distinct_clients_daily(spark, source).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert as_bag(counts.approx_distinct_clients_daily(spark, source).collect()) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_wide_objects_are_accepted(spark):
    body = {f"extra{i}": i for i in range(50_000)} | {"sentence1": "a", "sentence2": "b"}
    rows = spark.createDataFrame([(json.dumps(body),), (json.dumps(body) + " x",)], "body string")
    first, second = decode_requests(rows).select("sentence1", "error").collect()
    assert first["sentence1"] == "a" and first["error"] is None
    assert second["error"] is not None


def test_clean_pairs_have_nothing_to_set_aside(spark, scratch):
    for split in ("train", "validation", "test"):
        rows = spark.read.parquet(f"{data_dir('sf0.001')}/{split}_pairs.parquet")
        clean = validate_pairs(spark, data_dir("sf0.001")).where(F.col("split") == split).select("idx")
        rows.join(clean, "idx", "left_anti").write.parquet(f"{scratch}/{split}_pairs.parquet")
    assert validate_pairs(spark, scratch, f"{scratch}/quarantine").count() == 0
