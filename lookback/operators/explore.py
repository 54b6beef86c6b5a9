"""Exploration around the look-back: vocabularies, decisions, populations and joins.

Every aggregation here groups on keys that include the user or combines
map-side, so a heavy user is reduced before any shuffle. Windows only run
over already-aggregated rows whose number per partition key is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lookback.functions import fold_event_type
from lookback.operators.history import _decision_types, _history_rows, exact_weight_sum, is_decision, rank_within_user
from lookback.session import materialize
from lookback.spec import LookbackSpec


def decision_type_mix(latest: DataFrame) -> DataFrame:
    """``decision_type, users, share``: how many users' latest decision has each type."""
    # One row per decision type: the rows are few, and their total is one number.
    counts = latest.groupBy("decision_type").agg(F.count(F.lit(1)).alias("users")).collect()
    total = sum(r["users"] for r in counts)
    return latest.sparkSession.createDataFrame(
        [(r["decision_type"], r["users"], r["users"] / total) for r in counts],
        "decision_type string, users bigint, share double",
    )


def users_without_decision(events: DataFrame, spec_or_types) -> DataFrame:
    """``user_id, n_events, first_ts, last_ts`` for users with events but no decision at all."""
    return (
        events.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max(is_decision(spec_or_types).cast("int")).alias("_decided"),
        )
        .filter(F.col("_decided") == 0)
        .select("user_id", F.col("n_events").cast("long"), "first_ts", "last_ts")
    )


def decisions_per_user(events: DataFrame, spec_or_types) -> DataFrame:
    """``user_id, n_decisions, n_types, first_ms, last_ms`` for every deciding user."""
    return (
        events.filter(is_decision(spec_or_types))
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_decisions"),
            F.countDistinct("event_type").cast("long").alias("n_types"),
            F.min("t_ms").alias("first_ms"),
            F.max("t_ms").alias("last_ms"),
        )
    )


def churn_vs_renew_type_profile(latest: DataFrame, totals: DataFrame) -> DataFrame:
    """Per anchor type and event type: ``deciders, users_with, mean_n, mean_weight``.

    Means are over all deciders of the group; users without the type count as 0.
    """
    deciders = latest.groupBy("decision_type").agg(F.count(F.lit(1)).alias("deciders"))
    joined = totals.join(latest.select("user_id", "decision_type"), "user_id")
    sums = joined.groupBy("decision_type", "event_type").agg(
        F.count(F.lit(1)).alias("users_with"), F.sum("n").alias("_n"), exact_weight_sum("weight").alias("_w")
    )
    return sums.join(F.broadcast(deciders), "decision_type").select(
        "decision_type",
        "event_type",
        F.col("deciders").cast("long"),
        F.col("users_with").cast("long"),
        (F.col("_n") / F.col("deciders")).alias("mean_n"),
        (F.col("_w") / F.col("deciders")).alias("mean_weight"),
    )


def population_timeline(sparse: DataFrame) -> DataFrame:
    """``decision_type, event_type, bucket, n, users``: kept counts over all users."""
    return sparse.groupBy("decision_type", "event_type", "bucket").agg(
        F.sum("n").cast("long").alias("n"), F.count(F.lit(1)).cast("long").alias("users")
    )


def churn_share_by_plan(latest: DataFrame, subscribers: DataFrame, churn_type: str = "Churn") -> DataFrame:
    """``plan, deciders, churners, churn_share`` over deciders found in the subscriber table."""
    joined = latest.join(subscribers.select("user_id", "plan"), "user_id")
    return (
        joined.groupBy("plan")
        .agg(
            F.count(F.lit(1)).alias("deciders"),
            F.count(F.when(F.col("decision_type") == churn_type, 1)).alias("churners"),
        )
        .select(
            "plan",
            F.col("deciders").cast("long"),
            F.col("churners").cast("long"),
            (F.col("churners") / F.col("deciders")).alias("churn_share"),
        )
    )


def market_key(col: str = "market"):
    """Market without surrounding white space, in lower case; null stays null."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def totals_by_market(totals: DataFrame, subscribers: DataFrame) -> DataFrame:
    """``market_key, event_type, users, n, weight``: totals summed per folded market."""
    subs = subscribers.select("user_id", market_key().alias("market_key"))
    joined = totals.join(subs, "user_id")
    return joined.groupBy("market_key", "event_type").agg(
        F.countDistinct("user_id").cast("long").alias("users"),
        F.sum("n").cast("long").alias("n"),
        exact_weight_sum("weight").alias("weight"),
    )


def top_users_by_weight(totals: DataFrame, k: int = 10) -> DataFrame:
    """``event_type, rank, user_id, n, weight``: the ``k`` heaviest users per type.

    Ties break on user id. The rank filter lets Spark keep only ``k`` rows per
    type in each map task before the shuffle (a partial group limit).
    """
    w = Window.partitionBy("event_type").orderBy(F.col("weight").desc(), F.col("user_id").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("event_type", F.col("rank").cast("int"), "user_id", "n", "weight")
    )


def event_type_catalog(raw_events: DataFrame, spec_or_types) -> DataFrame:
    """``event_type, n_rows, n_users, is_decision`` for every distinct non-null type."""
    return (
        raw_events.filter(F.col("event_type").isNotNull())
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).cast("long").alias("n_rows"), F.countDistinct("user_id").cast("long").alias("n_users"))
        .withColumn("is_decision", is_decision(spec_or_types))
    )


def event_type_variants(raw_events: DataFrame) -> DataFrame:
    """``folded, variants, n_rows`` for folded types shared by two or more raw types."""
    per_type = (
        raw_events.filter(F.col("event_type").isNotNull())
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("folded", fold_event_type("event_type"))
    )
    return (
        per_type.groupBy("folded")
        .agg(F.sort_array(F.collect_list("event_type")).alias("variants"), F.sum("_n").cast("long").alias("n_rows"))
        .filter(F.size("variants") >= 2)
    )


def late_arrival_profile(raw_events: DataFrame) -> DataFrame:
    """``event_type, n, n_early, n_over_hour, max_lateness_s``: how late rows reach the collector."""
    late = (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return (
        raw_events.filter(F.col("ts").isNotNull() & F.col("event_type").isNotNull())
        .select("event_type", late.alias("_late"))
        .groupBy("event_type")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n"),
            F.count(F.when(F.col("_late") < 0, 1)).cast("long").alias("n_early"),
            F.count(F.when(F.col("_late") > 3600, 1)).cast("long").alias("n_over_hour"),
            F.max("_late").alias("max_lateness_s"),
        )
    )


def user_activity_span(events: DataFrame) -> DataFrame:
    """``user_id, n_events, n_types, first_ts, last_ts`` per user."""
    return events.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_events"),
        F.countDistinct("event_type").cast("long").alias("n_types"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def pre_decision_silence(events: DataFrame, spec_or_types) -> DataFrame:
    """``user_id, decision_type, n_history, last_gap_ms`` for every deciding user.

    ``last_gap_ms`` is the smallest gap of a history row (no horizon), 0 when
    another row shares the anchor's instant, null without history. Pure
    aggregation: the anchor row is discounted rather than searched for.
    """
    hist = _history_rows(events, spec_or_types)
    anchor_like = (F.col("t_ms") == F.col("a_ms")) & (F.col("event_type") == F.col("a_type"))
    per_user = hist.groupBy("user_id").agg(
        F.first("a_type").alias("decision_type"),
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(anchor_like, 1)).alias("_anchor_rows"),
        F.min(F.when(~anchor_like, F.col("gap_ms"))).alias("_min_other"),
    )
    return per_user.select(
        "user_id",
        "decision_type",
        (F.col("_rows") - 1).cast("long").alias("n_history"),
        F.when(F.col("_anchor_rows") > 1, F.lit(0).cast("long")).otherwise(F.col("_min_other")).alias("last_gap_ms"),
    )


def sampled_users(col: str = "user_id", fraction: float = 0.01):
    """True for users whose md5 (first 8 hex digits, unsigned) is below ``fraction * 2^32``."""
    x = F.conv(F.substring(F.md5(F.col(col).cast("string")), 1, 8), 16, 10).cast("decimal(20,0)")
    return x < F.lit(fraction * 4294967296.0).cast("decimal(30,6)")


def event_transition_counts(events: DataFrame, spec: LookbackSpec) -> DataFrame:
    """``from_type, to_type, to_anchor, n``: neighbouring types in histories up to the anchor.

    A user's sequence is the history oldest first (time, then non-decisions
    before decisions, then type) followed by the anchor. Rows that tie in the
    order share their type, so the counts are fixed.
    """
    from lookback.operators.history import history_before_decision, latest_decision

    events = events.select("user_id", "t_ms", "event_type")
    hist = history_before_decision(events, spec)
    steps = hist.select(
        "user_id", "t_ms", "event_type", is_decision(spec).alias("_dec"), F.col("decision_type"), F.lit(False).alias("_anchor")
    )
    # An anchor without a history pairs with nothing.
    anchor_rows = latest_decision(events, spec).select(
        "user_id",
        F.col("decision_ms").alias("t_ms"),
        F.col("decision_type").alias("event_type"),
        F.lit(True).alias("_dec"),
        "decision_type",
        F.lit(True).alias("_anchor"),
    )
    seq = steps.unionByName(anchor_rows)
    # Number every user's sequence without a per-user sort, then pair each
    # step with the next one: an equi-join on (user, rank), unique keys.
    order = [F.col("_anchor").asc(), F.col("t_ms").asc(), F.col("_dec").asc(), F.col("event_type").asc()]
    ranked = rank_within_user(seq.select("user_id", "t_ms", "event_type", "_dec", "_anchor"), order, "_rank")
    cur = ranked.select("user_id", "_rank", F.col("event_type").alias("from_type"))
    nxt = ranked.select(
        "user_id", (F.col("_rank") - 1).alias("_rank"), F.col("event_type").alias("to_type"), F.col("_anchor").alias("to_anchor")
    )
    pairs = cur.join(nxt, ["user_id", "_rank"])
    return pairs.groupBy("from_type", "to_type", "to_anchor").agg(F.count(F.lit(1)).cast("long").alias("n"))


def decision_cohort_timeline(sparse: DataFrame) -> DataFrame:
    """``cohort_week, decision_type, event_type, bucket, n, users``.

    The population timeline split by the UTC calendar week (starting Monday)
    of each user's anchor, to see whether pre-decision behavior shifts over
    time.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    week = F.date_trunc("week", F.timestamp_add("MILLISECOND", F.col("decision_ms"), epoch)).cast("date")
    return sparse.groupBy(week.alias("cohort_week"), "decision_type", "event_type", "bucket").agg(
        F.sum("n").cast("long").alias("n"), F.count(F.lit(1)).cast("long").alias("users")
    )


def spec_sensitivity(all_specs: DataFrame) -> DataFrame:
    """``spec_id, event_type, users, n, weight``: how the totals of each type move across specs."""
    return all_specs.groupBy("spec_id", "event_type").agg(
        F.countDistinct("user_id").cast("long").alias("users"),
        F.sum("n").cast("long").alias("n"),
        exact_weight_sum("weight").alias("weight"),
    )


def complaint_words_by_outcome(kept: DataFrame, outcomes=("Churn", "Renew"), note_type: str = "Complaint") -> DataFrame:
    """``word, churn_notes, renew_notes, odds_ratio``: words of complaint notes by what the user decided.

    ``kept`` is ``kept_history`` with ``payload``. A word is a run of letters, marks and digits of
    any script in lower case, and counts once per note. The odds ratio adds half a note to every
    cell, so words of one side only stay finite; above 1 a word is typical of the first outcome.
    """
    notes = kept.filter(
        (F.col("event_type") == note_type) & F.col("payload").isNotNull() & F.col("decision_type").isin(*outcomes)
    )
    words = F.regexp_extract_all(F.lower("payload"), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
    notes = materialize(
        notes.select((F.col("decision_type") == outcomes[0]).alias("churned"), F.array_distinct(words).alias("words"))
    )
    churn_total, renew_total = notes.agg(F.count_if("churned"), F.count_if(~F.col("churned"))).first()
    c, r = F.col("churn_notes"), F.col("renew_notes")
    return (
        notes.select("churned", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count_if("churned").alias("churn_notes"), F.count_if(~F.col("churned")).alias("renew_notes"))
        .withColumn("odds_ratio", ((c + 0.5) * (renew_total - r + 0.5)) / ((churn_total - c + 0.5) * (r + 0.5)))
    )


DAY_MS = 86_400_000


def decision_rate_after_event(events: DataFrame, spec_or_types, horizon_days=(1, 7, 30)) -> DataFrame:
    """``event_type, horizon_days, n, churned, renewed, churn_rate``: what follows an event, looking forward.

    Only events whose horizon ends within the data count, those of users who never decide included.
    An event's next decision is the first strictly later one; at one instant the greater type.

    It is looked up within the event's own day first, then among the first decisions of the
    user's later days, so a heavy user's rows are spread over as many groups as they have days.
    """
    # Codes ascend as types descend, so the smallest (time, code) is the next decision.
    types = sorted(_decision_types(spec_or_types), reverse=True)
    code = F.array_position(F.array(*[F.lit(x) for x in types]), F.col("event_type"))
    decision = F.when(is_decision(types), F.struct(F.col("t_ms").alias("t"), code.alias("code")))
    rows = events.select("user_id", "event_type", "t_ms", F.floor(F.col("t_ms") / DAY_MS).alias("day"), decision.alias("d"))

    later_days = Window.partitionBy("user_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("user_id", "day").agg(F.min("d").alias("first"))
    days = days.select("user_id", "day", F.min("first").over(later_days).alias("after_day"))
    later_today = Window.partitionBy("user_id", "day").orderBy(F.desc("t_ms")).rangeBetween(Window.unboundedPreceding, -1)
    found = (
        rows.withColumn("today", F.min("d").over(later_today))
        .filter(F.col("d").isNull())
        .join(days, ["user_id", "day"])
        .withColumn("next", F.coalesce("today", "after_day"))
    )

    end = events.agg(F.max("t_ms")).first()[0]
    horizon = F.col("horizon_days").cast("long") * DAY_MS
    in_time = F.coalesce(F.col("next.t") - F.col("t_ms") <= horizon, F.lit(False))

    def followed_by(name: str):
        return F.count_if(in_time & (F.col("next.code") == (types.index(name) + 1 if name in types else 0)))

    return (
        found.withColumn("horizon_days", F.explode(F.array(*[F.lit(int(x)) for x in horizon_days])))
        .filter(F.col("t_ms") + horizon <= F.lit(end))
        .groupBy("event_type", "horizon_days")
        .agg(F.count(F.lit(1)).alias("n"), followed_by("Churn").alias("churned"), followed_by("Renew").alias("renewed"))
        .withColumn("churn_rate", F.col("churned") / F.col("n"))
    )
