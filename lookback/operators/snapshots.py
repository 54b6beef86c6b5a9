"""Training tables for churn models: what was known about users each week, and what they did next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookback.functions import aging_weight
from lookback.operators.history import exact_weight_sum, is_decision
from lookback.spec import LookbackSpec

DAY_MS = 86_400_000
WEEK_MS = 7 * DAY_MS
#: 1970-01-05, the first Monday after the epoch. Week ``k`` starts ``k`` weeks later.
FIRST_MONDAY, FIRST_MONDAY_MS = "1970-01-05", 4 * DAY_MS

SNAPSHOTS = "user_id string, totals map<string,struct<n:bigint,weight:double>>, label string, snapshot_date date"


def _weeks(first: Column, last: Column) -> Column:
    """The weeks from the first Monday at or after ``first`` to the last one at or before ``last``, in ms."""
    a, b = F.ceil((first - FIRST_MONDAY_MS) / WEEK_MS), F.floor((last - FIRST_MONDAY_MS) / WEEK_MS)
    return F.explode(F.when(a <= b, F.sequence(a, b)))


def churn_training_snapshots(events: DataFrame, spec: LookbackSpec, label_days: int = 30) -> DataFrame:
    """``snapshot_date, user_id, totals, label`` for every Monday and user with recent events.

    ``events`` has ``received_at`` beside the columns of ``normalize_event_table``. A snapshot at time
    T sums, by event type, the events of the horizon before T that had arrived by then; nothing later
    changes it. ``label`` is the type of the user's first decision in the ``label_days`` after T,
    whenever it arrived, or null. Snapshots whose label window outlasts the events are left out.

    An event counts in as many snapshots as its horizon has weeks. It is repeated for them on its way
    into the aggregation, which reduces the rows before any shuffle.
    """
    window = label_days * DAY_MS
    start, end = events.agg(F.min(F.unix_millis("received_at")), F.max("t_ms")).first()
    if start is None:
        return events.sparkSession.createDataFrame([], SNAPSHOTS).select("snapshot_date", "user_id", "totals", "label")
    earliest, latest = F.lit(start + 1), F.lit(end - window)
    arrived = F.ceil(F.unix_micros("received_at") / 1000)
    known = events.select("user_id", "event_type", "t_ms", _weeks(F.greatest("t_ms", arrived, earliest), F.least(F.col("t_ms") + (spec.horizon_ms - 1), latest)).alias("week"))
    gap = F.col("week") * WEEK_MS + FIRST_MONDAY_MS - F.col("t_ms")
    totals = known.groupBy("week", "user_id", "event_type").agg(
        F.count(F.lit(1)).alias("n"), exact_weight_sum(aging_weight(gap, spec.aging_ms, spec.aging_rate)).alias("weight")
    )
    users = totals.groupBy("week", "user_id").agg(F.map_from_entries(F.collect_list(F.struct("event_type", F.struct("n", "weight")))).alias("totals"))
    decisions = events.filter(is_decision(spec)).select(
        "user_id", "event_type", "t_ms", _weeks(F.greatest(F.col("t_ms") - window, earliest), F.least(F.col("t_ms") - 1, latest)).alias("week")
    )
    first = F.max(F.struct((-F.col("t_ms")).alias("sooner"), "event_type"))
    labels = decisions.groupBy("week", "user_id").agg(first.alias("decision"))
    monday = F.date_add(F.lit(FIRST_MONDAY).cast("date"), (F.col("week") * 7).cast("int"))
    return users.join(labels, ["week", "user_id"], "left").select(monday.alias("snapshot_date"), "user_id", "totals", F.col("decision.event_type").alias("label"))
