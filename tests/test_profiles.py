"""Nested profiles agree with the flat reports; the upsert equals a full rebuild."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from lookback.operators import features
from lookback.plans import jobs, profiles
from lookback.sources import events as event_source
from lookback.spec import LookbackSpec

from compare import assert_same_rows


def test_profiles_match_reports(spark, sf001):
    prof = jobs.user_profiles(spark, sf001)
    users = jobs.normalize_event_table(spark, sf001).select("user_id").distinct().count()
    assert prof.count() == users
    flat = prof.select("user_id", F.explode("totals").alias("event_type", "t")).select(
        "user_id", "event_type", "t.n", "t.weight")
    assert_same_rows(flat.collect(), jobs.event_weights(spark, sf001).collect())
    cells = prof.select("user_id", F.posexplode("timeline").alias("bucket", "m")).select(
        "user_id", "bucket", F.explode("m").alias("event_type", "n"))
    dense = jobs.dense_timeline(spark, sf001).select(
        "user_id", "event_type", F.posexplode("counts").alias("bucket", "n")).filter("n > 0")
    assert_same_rows(cells.select("user_id", "event_type", "bucket", "n").collect(),
                     dense.select("user_id", "event_type", "bucket", "n").collect())
    lengths = prof.filter(F.size("totals") > 0).select("user_id", F.size("timeline").alias("k"))
    ext = jobs.timeline_extent(spark, sf001).select("user_id", (F.col("last_bucket") + 1).alias("k"))
    assert lengths.join(ext, ["user_id", "k"], "left_anti").count() == 0


def test_upsert_equals_full_rebuild(spark, sf001):
    raw = event_source.read_table(spark, sf001, "user_events")
    spec = jobs._spec(spark, sf001)
    table = tempfile.mkdtemp(prefix="lookback-profiles-")
    merged = profiles.upsert_user_profiles(raw, spec, table)
    full = features.user_profiles(event_source.normalize_event_table(raw), spec)

    def flat(df):
        # Map entry order is not part of the value: sort the entries before comparing.
        return df.select(
            "user_id", "decision_type", "decision_ms",
            F.to_json(F.array_sort(F.map_entries("totals"))).alias("t"),
            F.to_json(F.transform("timeline", lambda m: F.array_sort(F.map_entries(m)))).alias("l"),
        ).collect()

    assert merged.select("user_id").distinct().count() == merged.count()
    assert sorted(map(tuple, flat(merged))) == sorted(map(tuple, flat(full)))


def test_a_run_rewrites_only_buckets_with_changed_users(spark, tmp_path):
    spec = LookbackSpec(("Churn", "Renew"), 3600, 10, 3600)
    rows = [(i, f"u{i % 40}", i * 1000, "Churn" if i % 3 else "Call", i) for i in range(200)] + [(900, "u7", 500_000, "Renew", 1000), (901, "new", 1, "Call", 1000)]
    raw = spark.createDataFrame(rows, "event_id long, user_id string, t long, event_type string, r long").select(
        "event_id", "user_id", F.timestamp_millis("t").alias("ts"), "event_type", F.timestamp_millis("r").alias("received_at"))
    table, since = f"{tmp_path}/profiles", dt.datetime(1970, 1, 1, 0, 0, 1)
    profiles.build_profiles(raw.filter(F.col("received_at") < since), spec, table, since)
    before = profiles.bucket_folders(spark, table)
    for _ in range(2):  # a repeated run changes nothing
        profiles.merge_profiles(raw, spec, table, since, since, 2)
        after = profiles.bucket_folders(spark, table)
        assert 1 <= len([b for b in after if after[b] != before.get(b)]) <= 2
    assert len([name for name in os.listdir(table) if name.startswith("run=")]) == 2
    full = features.user_profiles(event_source.normalize_event_table(raw), spec)
    columns = ["user_id", "decision_type", "decision_ms", "totals", "timeline"]
    assert sorted(map(str, profiles.read_profiles(spark, table).select(columns).collect())) == sorted(map(str, full.select(columns).collect()))
    assert profiles.read_profiles(spark, table, 1).filter("user_id = 'new'").count() == 0
