"""Totals, histograms, timelines and profiles built from the sparse history.

Each operator takes an event table, or the output of
``history.sparse_history`` when several of them share one computed history.
All of these start from that sparse history, which has already been
reduced to at most ``types * (N + 2)`` rows per user, so the collections
built here (maps and arrays per user and type) have a bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookback.operators.history import sparse_history, sparse_history_by_spec, summed_weight
from lookback.spec import LookbackSpec


def _sparse(events_or_sparse: DataFrame, spec: LookbackSpec, anchor_table: DataFrame | None = None) -> DataFrame:
    if "last_bucket" in events_or_sparse.columns and "bucket" in events_or_sparse.columns:
        return events_or_sparse
    return sparse_history(events_or_sparse, spec, anchor_table)


def bucket_counts(events: DataFrame, spec: LookbackSpec) -> DataFrame:
    """Sparse histogram: ``user_id, event_type, bucket, n`` for buckets with a kept row."""
    return _sparse(events, spec).select("user_id", "event_type", "bucket", "n")


def event_weights(events: DataFrame, spec: LookbackSpec) -> DataFrame:
    """The totals report: ``user_id, event_type, n, weight`` over kept rows."""
    return (
        _sparse(events, spec)
        .groupBy("user_id", "event_type")
        .agg(F.sum("n").cast("long").alias("n"), summed_weight().alias("weight"))
    )


def event_counts(events: DataFrame, spec: LookbackSpec) -> DataFrame:
    """``user_id, event_type, n``: kept events per user and type."""
    return event_weights(events, spec).select("user_id", "event_type", "n")


def _dense_counts(entries: str, last_bucket: str):
    """Scatter ``array<struct<bucket, n>>`` (distinct buckets) into a zero-filled array.

    One pass over the few kept buckets, each adding its count at its index;
    no per-bucket lookup structure is built.
    """
    zeros = F.array_repeat(F.lit(0).cast("long"), (F.col(last_bucket) + 1).cast("int"))
    return F.aggregate(
        F.col(entries),
        zeros,
        lambda acc, e: F.transform(acc, lambda x, j: F.when(j == e["bucket"], x + e["n"]).otherwise(x)),
    )


def analyze_decisions(events: DataFrame, spec: LookbackSpec, anchor_table: DataFrame | None = None) -> DataFrame:
    """The whole look-back in one aggregation.

    One row per user and event type with a kept event: ``n`` (kept events),
    ``weight`` (sum of age weights) and ``counts`` (kept events per bucket,
    buckets 0 to the user's ``last_bucket``, zero-filled). Totals and timeline
    reports are projections of this frame. ``anchor_table`` (from
    ``history.anchors``) can be passed to share it between specs with the
    same decision types.
    """
    return totals_and_counts(_sparse(events, spec, anchor_table))


def analyze_decisions_by_spec(events: DataFrame, specs: dict[int, LookbackSpec]) -> DataFrame:
    """``analyze_decisions`` for many specs, with ``spec_id`` in front; see ``sparse_history_by_spec``."""
    return totals_and_counts(sparse_history_by_spec(events, specs), "spec_id")


def totals_and_counts(sparse: DataFrame, *keys: str) -> DataFrame:
    """Totals and timelines of a sparse history, for each value of ``keys``."""
    return (
        sparse.groupBy(*keys, "user_id", "event_type")
        .agg(
            F.sum("n").cast("long").alias("n"),
            summed_weight().alias("weight"),
            F.max("last_bucket").alias("last_bucket"),
            F.collect_list(F.struct(F.col("bucket"), F.col("n"))).alias("_entries"),
        )
        .select(*keys, "user_id", "event_type", "n", "weight", _dense_counts("_entries", "last_bucket").alias("counts"))
    )


def dense_timeline(events: DataFrame, spec: LookbackSpec) -> DataFrame:
    """The timeline report: ``user_id, event_type, counts`` (array of bucket counts)."""
    return analyze_decisions(events, spec).select("user_id", "event_type", "counts")


PROFILE_TOTALS_TYPE = "map<string,struct<n:bigint,weight:double>>"
PROFILE_TIMELINE_TYPE = "array<map<string,bigint>>"


def user_profiles(events: DataFrame, spec: LookbackSpec) -> DataFrame:
    """One nested profile for every user of the event table.

    ``user_id, decision_type, decision_ms, totals, timeline``: totals maps
    each kept type to its ``n`` and ``weight``; timeline holds
    ``last_bucket + 1`` maps of type to count, one per bucket. Users with
    nothing kept get an empty map and an empty array; users without a
    decision also get null decision fields.
    """
    from lookback import session
    from lookback.operators.history import anchors

    # Anchors and the bounded sparse history are computed once and reused
    # by the totals, the timeline and the decision fields.
    anchor_table = session.materialize(anchors(events, spec))
    sparse = session.materialize(sparse_history(events, spec, anchor_table))
    totals = sparse.groupBy("user_id", "event_type").agg(
        F.sum("n").cast("long").alias("n"), summed_weight().alias("weight")
    )
    per_user_totals = totals.groupBy("user_id").agg(
        F.map_from_entries(
            F.collect_list(F.struct("event_type", F.struct(F.col("n"), F.col("weight"))))
        ).alias("totals")
    )
    per_user_cells = sparse.groupBy("user_id").agg(
        F.max("last_bucket").alias("last_bucket"),
        F.collect_list(F.struct("bucket", "event_type", "n")).alias("_cells"),
    )
    timeline = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("last_bucket")),
        lambda i: F.map_from_entries(
            F.transform(
                F.filter(F.col("_cells"), lambda c: c["bucket"] == i),
                lambda c: F.struct(c["event_type"], c["n"]),
            )
        ),
    )
    nested = per_user_totals.join(
        per_user_cells.select("user_id", timeline.alias("timeline")), "user_id"
    )
    users = events.select("user_id").distinct()
    decided = anchor_table.select(
        "user_id", F.col("a_type").alias("decision_type"), F.col("a_ms").alias("decision_ms")
    )
    return (
        users.join(decided, "user_id", "left")
        .join(nested, "user_id", "left")
        .select(
            "user_id",
            "decision_type",
            "decision_ms",
            F.coalesce(F.col("totals"), F.create_map().cast(PROFILE_TOTALS_TYPE)).alias("totals"),
            F.coalesce(F.col("timeline"), F.array().cast(PROFILE_TIMELINE_TYPE)).alias("timeline"),
        )
    )


def stage_counts(events: DataFrame, spec: LookbackSpec) -> DataFrame:
    """One row: ``n_events, n_users, n_timeline_rows, n_totals_rows`` of a run."""
    read = events.agg(
        F.count(F.lit(1)).alias("n_events"), F.countDistinct("user_id").alias("n_users")
    ).first()
    rows = analyze_decisions(events, spec).count()
    return events.sparkSession.createDataFrame(
        [(read["n_events"], read["n_users"], rows, rows)],
        "n_events bigint, n_users bigint, n_timeline_rows bigint, n_totals_rows bigint",
    )


def preview_profiles(profiles: DataFrame, n: int = 100) -> DataFrame:
    """Totals of the ``n`` smallest user ids (code-point order), flattened.

    Users with empty totals still take a place but give no row.
    """
    first = profiles.orderBy("user_id").limit(n)
    return first.select("user_id", F.explode("totals").alias("event_type", "t")).select(
        "user_id", "event_type", F.col("t.n").alias("n"), F.col("t.weight").alias("weight")
    )
