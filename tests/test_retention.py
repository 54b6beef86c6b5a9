"""Retention by age and churn odds against other formulations, weekly snapshots against plain loops."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lookback.operators import retention_sql, snapshots
from lookback.plans import jobs

from compare import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_retention_curve_and_odds_equal_their_sql(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    curve = jobs.plan_retention_curve(spark, path).collect()
    assert_same_rows(curve, duck(path, retention_sql.PLAN_RETENTION_CURVE_SQL)[1])
    assert curve
    odds = jobs.churn_odds_like_for_like(spark, path).collect()
    assert_same_rows(odds, duck(path, retention_sql.CHURN_ODDS_LIKE_FOR_LIKE_SQL)[1], rel=1e-5)


def test_snapshots_know_only_what_had_arrived(spark, data_dir, tmp_path):
    folder, week, day = os.path.join(data_dir, "sf0.001"), 7 * 86_400_000, 86_400_000
    spec = jobs._spec(spark, folder, 3)
    events = jobs._events(spark, folder, keep=("received_at",)).select("user_id", "event_type", "t_ms", F.unix_micros("received_at").alias("r")).collect()
    start, end = min(e.r for e in events), max(e.t_ms for e in events)
    expected = {}
    for t in range(4 * day, end - 30 * day + 1, week):
        if t * 1000 <= start:
            continue
        counts, decided = defaultdict(Counter), {}
        for e in events:
            if e.r <= t * 1000 and 0 <= t - e.t_ms < spec.horizon_ms:
                counts[e.user_id][e.event_type] += 1
            if e.event_type in spec.decision_types and t < e.t_ms <= t + 30 * day:
                best = (-e.t_ms, e.event_type)
                decided[e.user_id] = max(decided.get(e.user_id, best), best)
        date = dt.date(1970, 1, 1) + dt.timedelta(days=t // day)
        expected |= {(date, u): (dict(own), decided.get(u, (0, None))[1]) for u, own in counts.items()}
    got = jobs.churn_training_snapshots(spark, folder, out_dir=f"{tmp_path}/snapshots").collect()
    assert {(r.snapshot_date, r.user_id): ({k: v.n for k, v in r.totals.items()}, r.label) for r in got} == expected
    assert len(got) == len(expected) > 100 and {r.label for r in got} >= {None, "Churn"}
    assert any(name.startswith("snapshot_date=") for name in os.listdir(f"{tmp_path}/snapshots"))


def test_snapshot_weights_fall_with_age(spark):
    spec = jobs.spec_mod.LookbackSpec(("Churn",), 86_400, 5, 86_400)
    at = 11 * 86_400_000  # a Monday
    rows = [("u", "Call", at - 1000, 1), ("u", "Call", at - 2 * 86_400_000, 1), ("u", "Call", at + 1, 1), ("u", "Late", at - 1, at + 1), ("u", "Churn", at + 40 * 86_400_000, 1)]
    events = spark.createDataFrame(rows, "user_id string, event_type string, t_ms long, r long").withColumn("received_at", F.timestamp_millis("r"))
    first = snapshots.churn_training_snapshots(events, spec).orderBy("snapshot_date").first()
    assert first.snapshot_date == dt.date(1970, 1, 12) and first.label is None
    assert {k: (v.n, v.weight) for k, v in first.totals.items()} == {"Call": (2, pytest.approx(1000 + 2 * 86_400_000 / (1 + 2 * 0.65)))}
    assert snapshots.churn_training_snapshots(events.limit(0), spec).count() == 0
