"""Invariants of the look-back and the shape of its physical plan."""

import contextlib
import io
import random

import pytest
from pyspark.sql import functions as F

from lookback.operators import features
from lookback.plans import jobs
from lookback.sources import events as event_source


def result_rows(df):
    return sorted((r.user_id, r.event_type, r.n, r.weight, tuple(r.counts)) for r in df.collect())


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_timelines_sum_to_n_and_share_length(spark, sf001):
    result = jobs.analyze_event_table(spark, sf001)
    summed = result.filter(F.aggregate("counts", F.lit(0).cast("long"), lambda a, c: a + c) != F.col("n"))
    assert summed.count() == 0
    lengths = result.groupBy("user_id").agg(F.countDistinct(F.size("counts")).alias("k"))
    assert lengths.filter("k > 1").count() == 0


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_order_partitioning_and_time_shift_do_not_matter(spark, small, seed):
    spec = jobs._spec(spark, small)
    raw = event_source.read_table(spark, small, "user_events")
    base = result_rows(features.analyze_decisions(event_source.normalize_event_table(raw), spec))
    rng = random.Random(seed)
    shuffled = raw.orderBy(F.rand(seed)).repartition(rng.randint(2, 11))
    shift = rng.randint(1, 10_000) * 1000  # whole milliseconds
    moved = shuffled.withColumn("ts", F.timestamp_micros(F.unix_micros("ts") + F.lit(shift * 1000)))
    again = result_rows(features.analyze_decisions(event_source.normalize_event_table(moved), spec))
    assert again == base


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_core_plan_prunes_pushes_and_stays_in_the_jvm(spark, sf001):
    plan = plan_text(jobs.event_weights(spark, sf001))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(ts), IsNotNull(event_type)]" in plan
    assert "ReadSchema: struct<user_id:string,ts:timestamp,event_type:string>" in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_top_k_limits_before_the_shuffle(spark, sf001):
    plan = plan_text(jobs.top_users_by_weight(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
