"""Parameters of the ready-made jobs reach the work, and plans scan no more than they need."""

import os

import pytest

from lookback.operators import history
from lookback.plans import jobs


def test_reports_are_written_in_the_files_asked_for(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    jobs.analyze_event_table(spark, folder, out_dir=f"{tmp_path}/out", num_partitions=3)
    for report in ("EventCountsAndWeights", "TimeLine"):
        assert sum(name.startswith("part-") for name in os.listdir(f"{tmp_path}/out/{report}")) == 3


def test_synthetic_logs_take_churners_and_time(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = jobs.synthesize_event_log(spark, folder, events_per_user=3, num_churn=5, decision_ts="2025-03-04 05:06:07")
    decisions = rows.filter("j = 0").collect()
    assert sum(r.event_type == "Churn" for r in decisions) == 5
    assert {r.value.split(",")[1] for r in decisions} == {"03/04/2025 05:06:07"}


def test_history_joins_the_events_once(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    hist = history.history_before_decision(jobs._events(spark, folder), jobs._spec(spark, folder))
    plan = hist._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [event_id") == 1 and plan.count("Join") == 1
