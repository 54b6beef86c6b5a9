"""Golden results for the built-in sample and hand-made edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lookback.operators import features, history
from lookback.sources import events as event_source
from lookback.spec import LookbackSpec

# The built-in three-user sample: times on one day and each user's event types in that order.
SAMPLE_TIMES = ["9:00:00", "9:03:00", "9:06:00", "9:10:00", "9:11:00", "9:13:00",
                "9:15:00", "9:20:00", "9:23:00", "9:24:00", "9:26:00", "9:25:00"]
SAMPLE_TYPES = {
    "100": ["Call", "Disconnect", "Call", "Call", "Disconnect", "Call", "Call", "Call", "Disconnect", "BadService", "Call", "Churn"],
    "101": ["Call", "Disconnect", "Call", "Call", "Disconnect", "Call", "Call", "Call", "Call", "Call", "Call", "Renew"],
    "102": ["Call", "Call", "Call", "Call", "Disconnect", "Call", "Call", "Call", "Call", "Call", "Call", "Renew"],
}


def sample_lines(year="14"):
    return [f"{u},12/01/{year} {t},{ty},120" for u, types in SAMPLE_TYPES.items() for t, ty in zip(SAMPLE_TIMES, types)]


def dense(n_cells, ones):
    return [1 if i in ones else 0 for i in range(n_cells)]


ORIGIN = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
# Made up for the test: one user per edge case, times in seconds after ORIGIN.
EDGE_EVENTS = [
    ("none", 0, "Call"),
    ("only", 0, "Churn"), ("only", 5, "Call"),
    ("far", 1000, "Churn"), ("far", 0, "A"),
    ("multi", 0, "Call"), ("multi", 60, "Renew"), ("multi", 120, "Churn"),
    ("edge", 1000, "Churn"), ("edge", 941, "A"), ("edge", 940, "A"), ("edge", 761, "B"), ("edge", 760, "C"),
    ("pad", 1000, "Churn"), ("pad", 990, "A"), ("pad", 0, "B"),
    ("tie", 100, "Churn"), ("tie", 100, "Call"), ("tie", 100, "Renew"),
    ("dup", 60, "Churn"), ("dup", 60, "Churn"), ("dup", 30, "A"), ("dup", 30, "A"),
]
EDGE_EXPECTED = {
    ("multi", "Call"): (1, 5853.6585, "0,0,0,1,"),
    ("multi", "Renew"): (1, 5581.3953, "0,0,1,0,"),
    ("edge", "A"): (2, 11422.9795, "0,1,1,0,0,"),
    ("edge", "B"): (1, 6073.6976, "0,0,0,0,1,"),
    ("pad", "A"): (1, 4347.8261, "0,1,0,0,0,"),
    ("tie", "Call"): (1, 0.0, "0,1,"),
    ("tie", "Churn"): (1, 0.0, "0,1,"),
    ("dup", "A"): (2, 10810.8108, "0,2,"),
    ("dup", "Churn"): (1, 0.0, "0,1,"),
}
EDGE_SPEC = LookbackSpec(("Churn", "Renew"), 60, 2, 4)


def edge_events(spark):
    rows = [(i, u, ORIGIN + dt.timedelta(seconds=s), t, None) for i, (u, s, t) in enumerate(EDGE_EVENTS)]
    raw = spark.createDataFrame(rows, "event_id long, user_id string, ts timestamp, event_type string, payload string")
    return event_source.normalize_event_table(raw)


def test_row_level_history_drops_exactly_one_anchor(spark):
    hist = history.history_before_decision(edge_events(spark), EDGE_SPEC)
    dup = sorted((r.event_type, r.gap_ms) for r in hist.filter(F.col("user_id") == "dup").collect())
    assert dup == [("A", 30000), ("A", 30000), ("Churn", 0)]
    tie = history.latest_decision(edge_events(spark), EDGE_SPEC).filter(F.col("user_id") == "tie").first()
    assert tie.decision_type == "Renew"


# Made-up log lines for the test, each with whether it should parse.
PARSE_CASES = [
    ("1,12/01/2014 09:00:00,Call,x", True),
    ("1,12/01/14 9:00:00,Call,x", True),
    ("1,12/01/2014 09:00:00,Call,x,y", True),
    ("1,12/01/2014 09:00:00,Call,", True),
    ("1,12/01/2014 09:00:00,Call", False),
    ("", False),
    ("user,time,eventType,extra", False),
    ("1,13/45/2014 09:00:00,Call,x", False),
    ("1,12/01/2014 09:00:00x,Call,x", False),
    ("1,2/29/2023 09:00:00,Call,x", False),
    ("1,2/29/2024 23:59:59,Call,x", True),
    ("1,1/5/2026 24:00:00,Call,x", False),
]


def test_spec_validation():
    with pytest.raises(ValueError):
        LookbackSpec(("Churn",), 0, 1, 1)
    with pytest.raises(ValueError):
        LookbackSpec((), 60, 1, 1)
    assert LookbackSpec.from_row({"decision_types": "Churn, Renew", "bucket_seconds": 60, "num_intervals": 1,
                                  "aging_seconds": 4, "aging_rate": None}).decision_types == ("Churn", " Renew")
