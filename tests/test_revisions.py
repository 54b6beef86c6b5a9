"""Report revisions equal a comparison of two separately made reports."""

import os

import pytest
from pyspark.sql import functions as F

from lookback.operators import features, history
from lookback.operators.revisions import report_revisions
from lookback.plans import jobs
from lookback.sources import events as event_source
from lookback.spec import LookbackSpec


@pytest.mark.parametrize("days", [7, 40])
def test_revisions_equal_two_reports(spark, data_dir, days):
    folder = os.path.join(data_dir, "sf0.01")
    raw, spec = event_source.read_table(spark, folder, "user_events"), jobs._spec(spark, folder)
    cutoff = raw.agg((F.max("received_at") - F.expr(f"interval {days} days")).alias("c")).first()["c"]
    reports, anchors = [], []
    for rows in (raw.filter(F.col("received_at") < F.lit(cutoff)), raw):
        events = event_source.normalize_event_table(rows)
        reports.append({(r.user_id, r.event_type): (r.n, r.weight) for r in features.event_weights(events, spec).collect()})
        anchors.append({r.user_id: (r.decision_ms, r.decision_type) for r in history.latest_decision(events, spec).collect()})
    old, new = reports
    expected = {}
    for key in old.keys() | new.keys():
        a, b = old.get(key, (None, None)), new.get(key, (None, None))
        if a != b:
            kind = "added" if a[0] is None else "removed" if b[0] is None else "changed"
            expected[key] = (kind, a[0], b[0], a[1], b[1], anchors[0].get(key[0]) != anchors[1].get(key[0]))
    got = jobs.report_revisions(spark, folder, cutoff=None if days == 7 else cutoff)
    assert got.columns == ["user_id", "event_type", "change", "old_n", "new_n", "old_weight", "new_weight", "anchor_moved"]
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()} == expected
    assert {e[0] for e in expected.values()} >= ({"added"} if days == 7 else {"added", "changed"})
    # Without another anchor, nothing goes away.
    assert all(e[5] or (e[0] != "removed" and (e[1] or 0) <= e[2]) for e in expected.values())


def test_a_moved_anchor_removes_old_rows(spark):
    rows = [("a", "Call", 0, True), ("a", "Churn", 1000, True), ("a", "SMS", 99_000, False), ("a", "Churn", 100_000, False),
            ("b", "Call", 0, True), ("b", "Churn", 1000, True), ("b", "Churn", 1000, False), ("c", "Call", 5, None), ("c", "Churn", 5, None)]
    events = spark.createDataFrame(rows, "user_id string, event_type string, t_ms long, early boolean")
    got = report_revisions(events, LookbackSpec(("Churn",), 10, 1, 60), F.col("early")).orderBy("user_id", "event_type").collect()
    assert [tuple(r) for r in got] == [
        ("a", "Call", "removed", 1, None, 1000.0, None, True),
        ("a", "SMS", "added", None, 1, None, 1000.0, True),
        ("b", "Churn", "added", None, 1, None, 0.0, False),
        ("c", "Call", "added", None, 1, None, 0.0, True),
    ]
