"""Deliveries merged into an event store, and anchors moved by late decisions, on made-up events."""

import os
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from lookback.spec import LookbackSpec
from lookback.streaming import anchor_moves, event_store

EVENTS = "event_id long, user_id string, ts timestamp, event_type string, payload string, received_at timestamp"


def made_up_rows(n=600):
    draw, start = random.Random(9), datetime(2026, 1, 5)
    rows = []
    for i in range(n):
        received = start + timedelta(hours=i * 240 / n)
        late = timedelta(hours=draw.choice([0, 0, 0, 0, 5, 60]))
        ts = draw.choice([received - late] * 30 + [None, datetime(1970, 1, 1)])
        kind = draw.choice(["Call", "SMS", "Churn", "Renew", None])
        rows.append((i if i % 97 else None, f"u{draw.randint(0, 30)}" if i % 50 else None, ts, kind, "é" * (i % 3), received))
    rows = [r for i, r in enumerate(rows) if r[0] is not None or i == 0]
    return sorted(rows + draw.sample(rows, 60), key=lambda r: r[5])


def files(store):
    return {os.path.join(d, f) for d, _, names in os.walk(store) for f in names if f.endswith(".parquet")}


def test_deliveries_add_only_new_rows_and_leave_other_dates_alone(spark, tmp_path):
    rows, store = made_up_rows(), f"{tmp_path}/store"
    cuts = [0, 100, 130, 131, 200, 300, 320, 400, 450, 500, 560, len(rows)]
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        delivery = spark.createDataFrame(rows[a:b], EVENTS)
        before = files(store)
        event_store.merge_delivery(delivery, store, most_parts=2)
        after = files(store)
        assert before <= after  # nothing is rewritten in place
        assert event_store.merge_delivery(delivery, store, most_parts=2) == 0
        assert files(store) == after
        if k == 4:  # a run that was cut off
            os.makedirs(f"{store}/run=0000000099-new/event_date=2026-01-06")
    live, replaced = event_store.date_parts(spark, store)
    assert replaced and max(map(len, live.values())) <= 2
    assert not set(replaced) & {f for parts in live.values() for f in parts}
    got = event_store.read_events(spark, store, delivery.schema)
    assert got.columns == [*delivery.columns, "event_date"]
    expected = {(*r, r[2] and r[2].date()) for r in rows}
    assert Counter(map(tuple, got.collect())) == Counter(expected)


def test_a_dates_files_stay_when_other_dates_get_rows(spark, tmp_path):
    store, day = f"{tmp_path}/store", datetime(2026, 2, 1)
    for k in range(8):
        at = day + timedelta(days=0 if k == 0 else 1)
        event_store.merge_delivery(spark.createDataFrame([(k, "u", at, "Call", "", at)], EVENTS), store, most_parts=3)
        if k == 0:
            first = event_store.date_parts(spark, store)[0]["event_date=2026-02-01"]
    live = event_store.date_parts(spark, store)[0]
    assert live["event_date=2026-02-01"] == first and len(live["event_date=2026-02-02"]) <= 3


@pytest.mark.parametrize("cuts", [[250], [40, 41, 300, 555]])
def test_anchor_moves_do_not_depend_on_the_cuts(spark, tmp_path, cuts):
    rows, spec = made_up_rows(), LookbackSpec(("Churn", "Renew"), 10, 1, 60)
    expected, anchors, received = {}, {}, Counter()
    for day in sorted({r[5].date() for r in rows}):
        own = [r for r in rows if r[5].date() == day and None not in (r[1], r[2], r[3])]
        received.update(r[1] for r in own)
        for user in {r[1] for r in own}:
            found = [(r[2], r[3]) for r in own if r[1] == user and r[3] in spec.decision_types]
            best = max([*found, *([anchors[user]] if user in anchors else [])], default=None)
            if best is not None and best != anchors.get(user):
                moves, reread = expected.get(user, (0, 0))
                expected[user] = (moves + 1, reread + received[user]) if user in anchors else (0, 0)
                anchors[user] = best
    watched = f"{tmp_path}/arriving"
    os.makedirs(watched)
    for k, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        spark.createDataFrame(rows[a:b], EVENTS).repartition(3).write.parquet(f"{watched}/part={k}")
        # The stream stops after every part and resumes from its checkpoint.
        stream = spark.readStream.schema(EVENTS).parquet(f"{watched}/part=*")
        anchor_moves.start_anchor_moves(stream, spec, f"{tmp_path}/moves", f"{tmp_path}/checkpoint").awaitTermination()
    got = {r.user_id: (r.moves, r.rows_reread) for r in anchor_moves.read_anchor_moves(spark, f"{tmp_path}/moves").collect()}
    assert got == expected and max(m for m, _ in expected.values()) > 1


def test_only_rows_that_the_store_lacks_are_stored_on_the_way(spark, tmp_path, monkeypatch):
    stored, materialize = [], event_store.session.materialize

    def counted(df):
        done = materialize(df)
        stored.append(event_store.session.row_count(done))
        return done

    monkeypatch.setattr(event_store.session, "materialize", counted)
    delivery = spark.createDataFrame(made_up_rows(100), EVENTS).cache()
    added = event_store.merge_delivery(delivery, f"{tmp_path}/store")
    assert added == delivery.select("event_id").distinct().count()
    assert event_store.merge_delivery(delivery, f"{tmp_path}/store") == 0
    assert sum(stored) == added
