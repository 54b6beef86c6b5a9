"""A user holding most rows gives the same results on every execution path."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from lookback.operators import explore, features, history
from lookback.sources import events as event_source
from lookback.spec import LookbackSpec

SPEC = LookbackSpec(("Churn", "Renew"), 600, 20, 300)
ORIGIN = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def skewed_events(spark):
    # Made up for the test: user "hot" has 6000 rows, including repeats and ties.
    rows = []
    for i in range(6000):
        rows.append((i, "hot", ORIGIN - dt.timedelta(seconds=7 * (i % 3000)), ["Call", "SMS", "Outage"][i % 3], None))
    rows.append((10_000, "hot", ORIGIN, "Renew", None))
    rows.append((10_001, "hot", ORIGIN, "Churn", None))
    for u in range(30):
        for k in range(20):
            rows.append((20_000 + 100 * u + k, f"u{u:02d}", ORIGIN - dt.timedelta(seconds=90 * k), "Call" if k else "Churn", None))
    raw = spark.createDataFrame(rows, "event_id long, user_id string, ts timestamp, event_type string, payload string")
    return event_source.normalize_event_table(raw.repartition(7))


def collect(df):
    return sorted(tuple(r) for r in df.collect())


def test_salted_join_matches_broadcast(spark):
    events = skewed_events(spark)
    plain = collect(features.analyze_decisions(events, SPEC).select("user_id", "event_type", "n", "weight", "counts"))
    spark.conf.set("lookback.anchors.broadcastRows", "0")
    spark.conf.set("lookback.anchors.heavyUserRows", "500")
    try:
        salted = collect(features.analyze_decisions(events, SPEC).select("user_id", "event_type", "n", "weight", "counts"))
    finally:
        spark.conf.unset("lookback.anchors.broadcastRows")
        spark.conf.unset("lookback.anchors.heavyUserRows")
    assert plain == salted
    hot = [r for r in plain if r[0] == "hot"]
    assert {r[1] for r in hot} >= {"Call", "Churn"}
    assert all(sum(r[4]) == r[2] for r in plain)


def test_rank_spans_partitions(spark):
    events = skewed_events(spark)
    ranked = history.order_user_events(events, SPEC)
    hot = ranked.filter(F.col("user_id") == "hot").select("t_ms", "event_type", "recency_rank").collect()
    ranks = sorted(r.recency_rank for r in hot)
    assert ranks == list(range(1, len(hot) + 1))
    by_rank = sorted(hot, key=lambda r: r.recency_rank)
    assert [r.event_type for r in by_rank[:2]] == ["Renew", "Churn"]
    assert all(a.t_ms >= b.t_ms for a, b in zip(by_rank, by_rank[1:]))


def test_transitions_count_every_step(spark):
    events = skewed_events(spark)
    trans = explore.event_transition_counts(events, SPEC)
    total = trans.agg(F.sum("n")).first()[0]
    hist = history.history_before_decision(events, SPEC)
    assert total == hist.count()
    assert trans.filter("to_anchor").agg(F.sum("n")).first()[0] == hist.select("user_id").distinct().count()


def test_many_specs_share_small_tasks(spark, monkeypatch):
    events = skewed_events(spark).coalesce(1)
    specs = {1: SPEC, 2: LookbackSpec(("Churn", "Renew"), 60, 5, 300), 3: LookbackSpec(("Churn",), 3600, 3, 60)}
    monkeypatch.setattr(history, "SPREAD_ROWS", 1000)
    repeated, reduce = [], history._reduce_history
    monkeypatch.setattr(history, "_reduce_history", lambda hist, *args: repeated.append(hist) or reduce(hist, *args))
    got = collect(features.analyze_decisions_by_spec(events, specs))
    monkeypatch.undo()
    expected = [(i, *r) for i, spec in specs.items() for r in collect(features.analyze_decisions(events, spec))]
    assert got == sorted(expected)
    assert len(repeated) == 2
    for hist in repeated:
        assert hist.select(F.spark_partition_id()).distinct().count() > 1
