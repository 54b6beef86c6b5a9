"""What late events changed in a report: two states of the totals from one pass over the events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookback.functions import aging_weight
from lookback.operators.history import (
    PART_SUM_TYPE,
    attach_anchors,
    is_decision,
    weight_from_parts,
    weight_parts,
)
from lookback.spec import LookbackSpec

#: Weights that differ by less than this part of themselves count as equal.
SAME_WEIGHT = 1e-9


def report_revisions(events: DataFrame, spec: LookbackSpec, known: Column) -> DataFrame:
    """Rows of the totals report that differ between the events ``known`` earlier and all events.

    ``known`` tells of each event whether the earlier report had it. Returns ``user_id, event_type,
    change`` ('added', 'changed' or 'removed'), ``old_n, new_n, old_weight, new_weight`` (null where
    a report lacks the row) and ``anchor_moved``: whether the user's decision is another one now, or
    the first. Equal rows are left out.

    Both anchors of a user come from one aggregation and meet the events in one join. Each event
    then counts towards either report, so the reports are never stored or joined.
    """
    events = events.withColumn("known", F.coalesce(known, F.lit(False)))
    anchor = F.struct(F.col("t_ms").alias("t"), F.col("event_type").alias("type"))
    both = events.filter(is_decision(spec)).groupBy("user_id").agg(
        F.max(F.when(F.col("known"), anchor)).alias("old_anchor"), F.max(anchor).alias("new_anchor")
    )
    joined = attach_anchors(events.select("user_id", "event_type", "t_ms", "known"), both)
    sums = []
    for state, present in (("old", F.col("known")), ("new", F.lit(True))):
        gap = F.col(f"{state}_anchor.t") - F.col("t_ms")
        counts = F.coalesce(present & (gap >= 0) & (gap < F.lit(spec.horizon_ms)), F.lit(False))
        high, low = weight_parts(F.when(counts, aging_weight(gap, spec.aging_ms, spec.aging_rate)).otherwise(0.0))
        # The anchor itself is no history: one row less, of weight 0, in the group of its type.
        is_anchor = F.coalesce(F.col("event_type") == F.col(f"{state}_anchor.type"), F.lit(False))
        sums += [
            (F.sum(counts.cast("long")) - F.max(is_anchor.cast("long"))).alias(f"{state}_n"),
            weight_from_parts(F.sum(high.cast(PART_SUM_TYPE)), F.sum(low.cast(PART_SUM_TYPE))).alias(f"{state}_weight"),
        ]
    moved = ~F.col("old_anchor").eqNullSafe(F.col("new_anchor"))
    totals = joined.groupBy("user_id", "event_type").agg(*sums, F.max(moved).alias("anchor_moved"))
    old, new = F.col("old_n") > 0, F.col("new_n") > 0
    drift = F.abs(F.col("new_weight") - F.col("old_weight")) > SAME_WEIGHT * F.greatest("old_weight", "new_weight")
    change = (
        F.when(new & ~old, "added").when(old & ~new, "removed")
        .when(old & new & ((F.col("old_n") != F.col("new_n")) | drift), "changed")
    )
    cells = [F.when(F.col(f"{s}_n") > 0, F.col(f"{s}_{c}")).alias(f"{s}_{c}") for c in ("n", "weight") for s in ("old", "new")]
    return totals.select("user_id", "event_type", change.alias("change"), *cells, "anchor_moved").filter("change is not null")
