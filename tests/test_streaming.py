"""Streaming jobs end in the same state as the batch jobs, across a restart."""

import tempfile

from pyspark.sql import functions as F

from lookback.operators import features, history
from lookback.sources import events as event_source
from lookback.spec import LookbackSpec
from lookback.streaming import ingest, lookback, tables

from compare import assert_same_rows

SPEC = LookbackSpec(("Churn", "Renew"), 3600, 70, 3600)


def land(raw, watched, lo, hi, k):
    part = raw
    if lo is not None:
        part = part.filter(F.col("received_at") >= F.lit(lo))
    if hi is not None:
        part = part.filter(F.col("received_at") < F.lit(hi))
    part.coalesce(1).write.parquet(f"{watched}/chunk={k}")


def run_stream(spark, folder, start):
    raw = event_source.read_table(spark, folder, "user_events")
    cuts = raw.agg(F.percentile_approx("received_at", [0.25, 0.5, 0.75], 1000).alias("q")).first()["q"]
    bounds = [None, *cuts, None]
    watched = tempfile.mkdtemp(prefix="lookback-watched-")
    for half in ((0, 1), (2, 3)):
        for k in half:
            land(raw, watched, bounds[k], bounds[k + 1], k)
        stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(f"{watched}/chunk=*")
        q = start(stream)
        q.awaitTermination()
        q.stop()
    return raw


def test_latest_decision_stream(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    table, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    raw = run_stream(spark, folder, lambda s: lookback.start_latest_decision(spark, s, SPEC, table, ckpt))
    got = tables.read_latest(spark, table, lookback.LATEST_SCHEMA).collect()
    expected = history.latest_decision(event_source.normalize_event_table(raw), SPEC).collect()
    assert_same_rows(got, expected)


def test_decision_reports_stream(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    raw = run_stream(spark, folder, lambda s: lookback.start_decision_reports(spark, s, SPEC, out, ckpt))
    batch = features.analyze_decisions(event_source.normalize_event_table(raw), SPEC)
    assert_same_rows(lookback.read_decision_reports(spark, out).collect(), batch.collect())


def test_old_events_are_read_only_for_moved_anchors(spark, monkeypatch):
    watched, out, ckpt = (tempfile.mkdtemp() for _ in range(3))
    columns = "event_id long, user_id string, t long, event_type string"
    read, reads = lookback.stored_events, []
    monkeypatch.setattr(lookback, "stored_events", lambda *args: reads.append(args[2]) or read(*args))
    parts = [
        [(1, "a", 10, "Call"), (2, "a", 5000, "Churn"), (3, "b", 7, "SMS")],
        [(4, "a", 4000, "Call"), (2, "a", 5000, "Churn"), (5, "a", 3, "Renew"), (6, "b", 8, "SMS"), (7, "a", 9000, "SMS")],
        [(8, "a", 9000, "Renew"), (9, "b", 8, "Call")],
        [(10, "a", 9000, "Call"), (11, "c", 1, "Churn")],
    ]
    for k, part in enumerate(parts):
        rows = spark.createDataFrame(part, columns).select(
            "event_id", "user_id", F.timestamp_millis("t").alias("ts"), "event_type", F.lit("").alias("payload")
        )
        rows.coalesce(1).write.parquet(f"{watched}/part={k}")
        stream = spark.readStream.schema(rows.schema).parquet(f"{watched}/part=*")
        lookback.start_decision_reports(spark, stream, SPEC, out, ckpt).awaitTermination()
        everything = spark.read.schema(rows.schema).parquet(*[f"{watched}/part={i}" for i in range(k + 1)])
        expected = features.analyze_decisions(event_source.normalize_event_table(everything), SPEC)
        assert_same_rows(lookback.read_decision_reports(spark, out).collect(), expected.collect())
        assert len(reads) == [1, 1, 2, 3][k]


def test_reports_pass_over_a_batch_without_well_formed_rows(spark):
    watched, out, ckpt = (tempfile.mkdtemp() for _ in range(3))
    # Events made up for the test; those of the first batch lack a user.
    columns = "event_id long, user_id string, t long, event_type string"
    batches = [[(1, None, 0, "Call")], [(2, "u", 0, "Call"), (3, "u", 60, "Churn")]]
    for k, rows in enumerate(batches):
        part = spark.createDataFrame(rows, columns).select(
            "event_id", "user_id", F.timestamp_seconds("t").alias("ts"), "event_type", F.lit("").alias("payload"))
        part.coalesce(1).write.parquet(f"{watched}/chunk={k}")
        stream = spark.readStream.schema(part.schema).parquet(f"{watched}/chunk=*")
        lookback.start_decision_reports(spark, stream, SPEC, out, ckpt).awaitTermination()
        assert lookback.read_decision_reports(spark, out).count() == k


def test_reports_keep_only_what_they_need_of_a_row(spark, tmp_path):
    # Events made up for the test.
    rows = spark.createDataFrame([(1, "u", 0, "Call"), (2, "u", 60, "Churn")], "event_id long, user_id string, t long, event_type string")
    rows = rows.select("event_id", "user_id", F.timestamp_seconds("t").alias("ts"), "event_type", F.lit("long note").alias("payload"))
    rows.write.parquet(f"{tmp_path}/arriving")
    stream = spark.readStream.schema(rows.schema).parquet(f"{tmp_path}/arriving")
    lookback.start_decision_reports(spark, stream, SPEC, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    assert set(spark.read.parquet(f"{tmp_path}/out/store").columns) == {"user_id", "ts", "event_type", "ub", "batch"}
    assert [(r.event_type, r.n) for r in lookback.read_decision_reports(spark, f"{tmp_path}/out").collect()] == [("Call", 1)]


def test_lines_of_a_long_log_file_are_parsed_by_many_tasks(spark, tmp_path):
    # Log lines made up for the test.
    lines = spark.range(0, 4000, 1, 1).selectExpr("concat('u', id, ',1/5/2026 9:03:07,Call,', id) AS value")
    lines.write.text(f"{tmp_path}/logs")
    events = f"{tmp_path}/events"
    ingest.start_log_ingest(spark, f"{tmp_path}/logs", events, f"{tmp_path}/quarantine", f"{tmp_path}/checkpoint").awaitTermination()
    found = spark.read.parquet(events)
    assert sorted(r.user_id for r in found.collect()) == sorted(f"u{i}" for i in range(4000))
    parts = found.groupBy(F.input_file_name()).count().collect()
    assert len(parts) == spark.sparkContext.defaultParallelism and max(r["count"] for r in parts) < 2 * 4000 / len(parts)
