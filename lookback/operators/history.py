"""Decisions, anchors and the history before them.

Input is an *event table*: ``user_id``, ``event_type`` and ``t_ms`` (whole
milliseconds since the epoch), optionally ``event_id`` and ``payload``; see
``sources.events.normalize_event_table``. The anchor of a user is their latest
decision; among rows at one instant decisions rank first, then the greater
event type. History is every other row of the user at or before the anchor.

Design for scale: nothing here sorts a user's rows in one task. The anchor is
a partial aggregation (``max`` of a struct), which combines map-side, and it
reaches the events through ``attach_anchors``: a broadcast when the anchor
table is small enough, otherwise a shuffle join in which heavy users are
salted over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lookback import session
from lookback.functions import aging_weight
from lookback.spec import LookbackSpec


def _decision_types(spec_or_types) -> tuple[str, ...]:
    if isinstance(spec_or_types, LookbackSpec):
        return spec_or_types.decision_types
    if isinstance(spec_or_types, str):
        return (spec_or_types,)
    return tuple(spec_or_types)


def _event_id(df: DataFrame) -> Column:
    if "event_id" in df.columns:
        return F.col("event_id")
    return F.lit(None).cast(LongType())


def is_decision(spec_or_types) -> Column:
    """True exactly when ``event_type`` is one of the decision types; false for null."""
    types = list(_decision_types(spec_or_types))
    return F.coalesce(F.col("event_type").isin(types), F.lit(False))


def flag_decisions(events: DataFrame, spec_or_types) -> DataFrame:
    """Add ``is_decision``: the event type equals a decision type character for character."""
    return events.withColumn("is_decision", is_decision(spec_or_types))


def recency_order(spec_or_types) -> list[Column]:
    """Newest first; at one instant decisions first, then event type descending."""
    return [F.col("t_ms").desc(), is_decision(spec_or_types).desc(), F.col("event_type").desc()]


def rank_within_user(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number each user's rows 1, 2, 3, ... in ``order``, without sorting a user in one task.

    The rows are range-partitioned on ``(user_id, *order)``, so a heavy user
    spans several partitions, and numbered by position inside their
    partition. A small table with one row per partition and user (first
    position and row count) gives each user's offset in earlier partitions;
    it joins back on ``(partition, user)``, a key no user dominates.
    """
    # The positions are stored once: range bounds come from a sample, so a second
    # computation could cut the partitions elsewhere.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(parts, F.col("user_id"), *order).sortWithinPartitions(F.col("user_id"), *order)
    # The id holds the partition index in its upper bits and the position below them.
    with_id = ordered.withColumn("_mid", F.monotonically_increasing_id())
    with_pos = with_id.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    ).drop("_mid")
    with_pos = session.materialize(with_pos)
    spans = with_pos.groupBy("_pid", "user_id").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    before = Window.partitionBy("user_id").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    return (
        with_pos.join(offsets.select("_pid", "user_id", "_first", "_offset"), ["_pid", "user_id"])
        .withColumn(name, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long"))
        .drop("_pid", "_pos", "_first", "_offset")
    )


def order_user_events(events: DataFrame, spec_or_types) -> DataFrame:
    """Number each user's events 1, 2, 3, ... from newest to oldest (``recency_rank``).

    Rows that still tie share user, time and type, so which takes which rank
    does not show in the result.
    """
    return rank_within_user(events, recency_order(spec_or_types), "recency_rank")


def _anchor_struct(df: DataFrame, spec_or_types) -> Column:
    # Struct order is the ranking: latest time, then greatest type, then id.
    return F.when(
        is_decision(spec_or_types),
        F.struct(F.col("t_ms").alias("t"), F.col("event_type").alias("type"), _event_id(df).alias("eid")),
    )


def anchors(events: DataFrame, spec_or_types) -> DataFrame:
    """One anchor per deciding user: ``user_id, a_ms, a_type, a_eid``.

    A filtered top-1 per group written as ``max(struct)``, so Spark combines
    it map-side before the shuffle and a heavy user costs no more than others.
    """
    decisions = events.filter(is_decision(spec_or_types))
    best = decisions.groupBy("user_id").agg(F.max(_anchor_struct(decisions, spec_or_types)).alias("a"))
    return best.select(
        "user_id",
        F.col("a.t").alias("a_ms"),
        F.col("a.type").alias("a_type"),
        F.col("a.eid").alias("a_eid"),
    )


def latest_decision(events: DataFrame, spec_or_types) -> DataFrame:
    """``user_id, decision_ms, decision_type`` for every user with a decision."""
    return anchors(events, spec_or_types).select(
        "user_id", F.col("a_ms").alias("decision_ms"), F.col("a_type").alias("decision_type")
    )


def attach_anchors(events: DataFrame, anchor_table: DataFrame) -> DataFrame:
    """Inner-join every event to its user's row of ``anchor_table`` without a skewed task.

    ``anchor_table`` has one row per user: the anchors, or any per-user table
    (a list of users selects their events). It is materialized in the
    checkpoint folder, its size observed on the way. Up to
    ``lookback.anchors.broadcastRows`` rows it is broadcast, and the
    event scan joins it map-side with no shuffle of the events at all. Beyond
    that, the events shuffle on ``(user_id, salt)``: users with more than
    ``lookback.anchors.heavyUserRows`` rows get ``ceil(rows / limit)`` salts,
    and their anchor row is repeated once per salt. The list of heavy users is
    broadcast; it has at most ``total_rows / limit`` entries.
    """
    spark = events.sparkSession
    anchor_table = session.materialize(anchor_table)
    max_broadcast = session.conf_int(spark, session.BROADCAST_ROWS_KEY, session.DEFAULT_BROADCAST_ROWS)
    if session.row_count(anchor_table) <= max_broadcast:
        return events.join(F.broadcast(anchor_table), "user_id")

    per_task = session.conf_int(spark, session.HEAVY_USER_ROWS_KEY, session.DEFAULT_HEAVY_USER_ROWS)
    per_user = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("_rows"))
    heavy = session.materialize(
        per_user.filter(F.col("_rows") > per_task).select(
            "user_id", F.ceil(F.col("_rows") / F.lit(per_task)).cast("int").alias("_fan")
        )
    )
    fan = F.coalesce(F.col("_fan"), F.lit(1))
    salt_source = [F.col(c) for c in ("t_ms", "ts", "event_type", "event_id", "payload") if c in events.columns]
    salted_events = events.join(F.broadcast(heavy), "user_id", "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_source), fan).cast("int")
    )
    salted_anchors = anchor_table.join(F.broadcast(heavy), "user_id", "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), fan - 1))
    )
    return salted_events.join(salted_anchors.drop("_fan"), ["user_id", "_salt"]).drop("_salt", "_fan")


def _history_rows(events: DataFrame, spec_or_types, anchor_table: DataFrame | None = None) -> DataFrame:
    """Events of deciding users at or before the anchor, anchor copies included."""
    if anchor_table is None:
        anchor_table = anchors(events, spec_or_types)
    joined = attach_anchors(events, anchor_table)
    return joined.filter(F.col("t_ms") <= F.col("a_ms")).withColumn(
        "gap_ms", (F.col("a_ms") - F.col("t_ms")).cast("long")
    )


def history_before_decision(events: DataFrame, spec_or_types) -> DataFrame:
    """Every history row of each deciding user, however old, with ``decision_ms`` and ``gap_ms``.

    Events after the anchor, the anchor itself and users without a decision
    give no rows; rows tied with the anchor have gap 0.

    The anchor table holds each user's whole anchor row and how often it
    occurs. The join leaves all of these copies out, and all but one come back
    from that small table, so the events are scanned and joined once.
    """
    columns = ["t_ms", "event_type", *[c for c in events.columns if c not in ("user_id", "t_ms", "event_type")]]
    copies = events.filter(is_decision(spec_or_types)).groupBy("user_id", *columns).agg(F.count(F.lit(1)).alias("_copies"))
    whole = session.materialize(copies.groupBy("user_id").agg(F.max(F.struct(*columns, "_copies")).alias("_anchor")))
    is_anchor = F.lit(True)
    for c in columns:
        is_anchor = is_anchor & F.col(c).eqNullSafe(F.col(f"_anchor.{c}"))
    others = attach_anchors(events, whole).filter((F.col("t_ms") <= F.col("_anchor.t_ms")) & ~is_anchor)
    again = whole.select("user_id", "_anchor", F.explode(F.expr("sequence(1, _anchor._copies)")).alias("_copy")).filter("_copy > 1")
    again = again.select("user_id", *[F.col(f"_anchor.{c}") for c in columns], "_anchor")
    return others.select(*again.columns).union(again).select(
        *events.columns,
        F.col("_anchor.t_ms").alias("decision_ms"),
        F.col("_anchor.event_type").alias("decision_type"),
        (F.col("_anchor.t_ms") - F.col("t_ms")).cast("long").alias("gap_ms"),
    )


def bucket_by_gap(history: DataFrame, spec: LookbackSpec) -> DataFrame:
    """Add ``bucket = floor(gap_ms / W)``; bucket 0 is nearest the decision."""
    return history.withColumn("bucket", F.floor(F.col("gap_ms") / F.lit(spec.bucket_ms)).cast("long"))


def within_horizon(history: DataFrame, spec: LookbackSpec) -> DataFrame:
    """Keep buckets 0 to N + 1, that is gaps below (N + 2) * W."""
    return history.filter(F.col("bucket") <= spec.last_kept_bucket)


def with_aging_weight(history: DataFrame, spec: LookbackSpec) -> DataFrame:
    """Add ``weight = gap / (1 + r * floor(gap / U))``."""
    return history.withColumn("weight", aging_weight("gap_ms", spec.aging_ms, spec.aging_rate))


def kept_history(events: DataFrame, spec: LookbackSpec) -> DataFrame:
    """History rows inside the horizon with ``gap_ms``, ``bucket``, ``weight`` and ``decision_type``."""
    return (
        history_before_decision(events, spec)
        .transform(bucket_by_gap, spec)
        .transform(within_horizon, spec)
        .transform(with_aging_weight, spec)
    )


def kept_times(events: DataFrame, spec: LookbackSpec, anchor_table: DataFrame | None = None) -> DataFrame:
    """The distinct times of kept events: ``user_id, decision_type, event_type, gap_ms``.

    Repeated rows are one. The anchor is removed by counting: its group stays only if it holds
    another row. The events are reduced before any shuffle.
    """
    hist = _history_rows(events, spec, anchor_table).filter(F.col("gap_ms") < F.lit(spec.horizon_ms))
    anchor_like = ((F.col("gap_ms") == 0) & (F.col("event_type") == F.col("a_type"))).cast("int")
    return (
        hist.groupBy("user_id", F.col("a_type").alias("decision_type"), "event_type", "gap_ms")
        .agg((F.count(F.lit(1)) - F.max(anchor_like)).alias("_n"))
        .filter(F.col("_n") > 0)
        .drop("_n")
    )


# Weights are summed as exact integers: each weight w is split into
# hi = floor(w * 2^16) and lo = floor(frac(w * 2^16) * 2^32), both exact, and
# the integer sums are turned back into one double with fixed operations.
# The total does not depend on row order, partitioning or retries, and any
# engine doing the same IEEE operations gets the same bits. Each row loses
# less than 2^-48 of a millisecond.
WEIGHT_SCALE = 65536.0
FRACTION_SCALE = 4294967296.0
PART_SUM_TYPE = "decimal(38,0)"


def weight_parts(w: Column) -> tuple[Column, Column]:
    """The two exact integer parts of a non-negative weight (see above)."""
    scaled = w * F.lit(WEIGHT_SCALE)
    hi = F.floor(scaled)
    lo = F.floor((scaled - hi) * F.lit(FRACTION_SCALE))
    return hi, lo


def weight_from_parts(hi_sum: Column, lo_sum: Column) -> Column:
    """One double from summed parts: ``(hi + lo / 2^32) / 2^16``."""
    return (hi_sum.cast("double") + lo_sum.cast("double") / F.lit(FRACTION_SCALE)) / F.lit(WEIGHT_SCALE)


def exact_weight_sum(col: str | Column) -> Column:
    """Sum of weights that does not depend on row order or partitioning."""
    c = F.col(col) if isinstance(col, str) else col
    hi, lo = weight_parts(c)
    return weight_from_parts(F.sum(hi.cast(PART_SUM_TYPE)), F.sum(lo.cast(PART_SUM_TYPE)))


def summed_weight(hi_col: str = "_whi", lo_col: str = "_wlo") -> Column:
    """Combine already split and partly summed weights (``sparse_history`` columns)."""
    return weight_from_parts(F.sum(hi_col), F.sum(lo_col))


def sparse_history(events: DataFrame, spec: LookbackSpec, anchor_table: DataFrame | None = None) -> DataFrame:
    """Per user, type and bucket: kept counts and weight sums, plus the timeline extent.

    Columns: ``user_id, decision_type, decision_ms, event_type, bucket, n,
    weight, last_bucket`` and the weight's exact integer parts ``_whi`` and
    ``_wlo``, which later sums combine (``summed_weight``). Only buckets 0 to N + 1 with a kept row appear;
    ``last_bucket`` is ``min(N + 1, oldest history bucket)``, so a row past the
    horizon still lengthens the timeline.

    The rows are reduced before any shuffle: every event past the horizon
    falls into one overflow bucket, and the anchor row is removed by
    subtracting one from its own group (its weight is 0), so no row needs a
    unique id. At most ``types * (N + 3)`` groups per user leave a map task.
    """
    return _reduce_history(_history_rows(events, spec, anchor_table), _spec_columns(spec))


def _spec_columns(spec: LookbackSpec) -> dict[str, Column]:
    return {
        "width": F.lit(spec.bucket_ms), "last": F.lit(spec.last_kept_bucket),
        "unit": F.lit(spec.aging_ms), "rate": F.lit(float(spec.aging_rate)),
    }


#: Events that one task repeats for many specs at most, unless they are of one user, type and week.
SPREAD_ROWS = 500_000
WEEK_MS = 604_800_000


def _spread(events: DataFrame) -> DataFrame:
    """The columns that cells are made of, dealt so that the groups of a task fit into memory.

    A task that reads a large file would hold the groups of all its rows for every spec. Rows of a
    user, type and week stay together, as most of them fall into the same groups.
    """
    rows = events.select("user_id", "event_type", "t_ms")
    parts = -(-events.count() // SPREAD_ROWS)
    return rows if parts < 2 else rows.repartition(parts, "user_id", "event_type", F.floor(F.col("t_ms") / WEEK_MS))


def sparse_history_by_spec(events: DataFrame, specs: dict[int, LookbackSpec]) -> DataFrame:
    """``sparse_history`` for many specs, with ``spec_id`` in front.

    Specs with the same decision types share one scan and one join: each
    history row is repeated for them on its way into the aggregation, which
    reduces the rows before any shuffle.
    """
    shared: dict[tuple[str, ...], dict[int, LookbackSpec]] = {}
    for spec_id, spec in specs.items():
        shared.setdefault(spec.decision_types, {})[spec_id] = spec
    out, spread = None, _spread(events)
    for types, own in shared.items():
        rows = [F.struct(F.lit(i).alias("spec_id"), *[c.alias(k) for k, c in _spec_columns(spec).items()]) for i, spec in own.items()]
        hist = _history_rows(spread, types, anchors(events, types)).withColumn("_spec", F.explode(F.array(*rows))).withColumn("spec_id", F.col("_spec.spec_id"))
        part = _reduce_history(hist, {k: F.col(f"_spec.{k}") for k in ("width", "last", "unit", "rate")}, "spec_id")
        out = part if out is None else out.unionByName(part)
    return out


def _reduce_history(hist: DataFrame, spec: dict[str, Column], *keys: str) -> DataFrame:
    """Sparse history of rows with anchors, for each value of ``keys`` (see ``sparse_history``)."""
    return with_extent(_history_cells(hist, spec, *keys), *keys)


def history_cells(hist: DataFrame, spec: LookbackSpec, whole: bool = True) -> DataFrame:
    """Counts and weight parts per user, type and bucket, the overflow bucket included.

    ``whole`` tells that ``hist`` holds all rows of its users, the anchor among them, which is then
    left out. Cells of further rows can be added to them; ``with_extent`` finishes the sums.
    """
    return _history_cells(hist, _spec_columns(spec), whole=whole)


def _history_cells(hist: DataFrame, spec: dict[str, Column], *keys: str, whole: bool = True) -> DataFrame:
    bucket = F.least(F.floor(F.col("gap_ms") / spec["width"]), spec["last"] + 1).cast("long")
    anchor_like = ((F.col("t_ms") == F.col("a_ms")) & (F.col("event_type") == F.col("a_type"))).cast("int")
    weight = F.when(bucket <= spec["last"], aging_weight("gap_ms", spec["unit"], spec["rate"]))
    hi, lo = weight_parts(F.coalesce(weight, F.lit(0.0)))
    return (
        hist.select(
            *keys,
            "user_id",
            F.col("a_type").alias("decision_type"),
            F.col("a_ms").alias("decision_ms"),
            "event_type",
            bucket.alias("bucket"),
            spec["last"].alias("_last"),
            anchor_like.alias("_anchor"),
            hi.alias("_hi"),
            lo.alias("_lo"),
        )
        .groupBy(*keys, "user_id", "decision_type", "decision_ms", "event_type", "bucket", "_last")
        .agg(
            (F.count(F.lit(1)) - F.max("_anchor") * int(whole)).alias("n"),
            F.sum(F.col("_hi").cast(PART_SUM_TYPE)).alias("_whi"),
            F.sum(F.col("_lo").cast(PART_SUM_TYPE)).alias("_wlo"),
        )
        .filter(F.col("n") > 0)
    )


def with_extent(cells: DataFrame, *keys: str) -> DataFrame:
    """The sparse history of summed cells: the overflow bucket only tells how long a timeline is."""
    per_user = Window.partitionBy(*keys, "user_id")
    return (
        cells.withColumn("last_bucket", F.least(F.max("bucket").over(per_user), F.col("_last")))
        .filter(F.col("bucket") <= F.col("_last"))
        .drop("_last")
        .withColumn("weight", weight_from_parts(F.col("_whi"), F.col("_wlo")))
    )


def timeline_extent(events: DataFrame, spec: LookbackSpec) -> DataFrame:
    """``user_id, last_bucket`` for every user with at least one history row."""
    hist = _history_rows(events, spec)
    anchor_like = ((F.col("t_ms") == F.col("a_ms")) & (F.col("event_type") == F.col("a_type"))).cast("long")
    return (
        hist.groupBy("user_id")
        .agg(F.max("gap_ms").alias("_max_gap"), (F.count(F.lit(1)) - F.max(anchor_like)).alias("_n"))
        .filter(F.col("_n") > 0)
        .select(
            "user_id",
            F.least(F.floor(F.col("_max_gap") / F.lit(spec.bucket_ms)), F.lit(spec.last_kept_bucket))
            .cast("long")
            .alias("last_bucket"),
        )
    )
