"""Ready-to-run jobs over a folder of Parquet tables.

Each function takes a SparkSession and the folder holding the tables
(``user_events``, ``event_lines``, ``subscribers``, ``analysis_specs``,
``type_weights``) and returns a DataFrame. Parameters default to the spec
with ``spec_id`` 2. Jobs that write output take ``out_dir``; without it they
write into a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback import session, spec as spec_mod
from lookback.functions import utc_wall_clock
from lookback.operators import approx, explore, features, history, models, patterns, reports, retention, revisions, snapshots, synthetic
from lookback.plans import analyze
from lookback.sources import events as event_source
from lookback.sources import logs

DEFAULT_SPEC_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return event_source.read_table(spark, folder, name)


def _spec(spark, folder, spec_id=DEFAULT_SPEC_ID) -> spec_mod.LookbackSpec:
    return spec_mod.load_spec(_table(spark, folder, "analysis_specs"), spec_id)


def _events(spark, folder, keep=()) -> DataFrame:
    return event_source.normalize_event_table(_table(spark, folder, "user_events"), "drop", keep=keep)


# ---- parameters and input rules ---------------------------------------------------------------

def validate_specs(spark, folder):
    """Check every parameter set of analysis_specs and list what is wrong with it."""
    return spec_mod.validate_specs(_table(spark, folder, "analysis_specs"))


def validate_event_table(spark, folder, fail_on_nulls: bool = False):
    """Count the event-table rows breaking each input rule; optionally fail on nulls."""
    return event_source.validate_event_table(_table(spark, folder, "user_events"), fail_on_nulls)


def normalize_event_table(spark, folder):
    """The event table in the look-back's schema, with millisecond times and malformed rows dropped."""
    return _events(spark, folder)


def dedupe_events(spark, folder, out_dir: str | None = None):
    """Write the event table with one row per collector event id and return it."""
    result = event_source.dedupe_events(_table(spark, folder, "user_events"))
    target = out_dir or session.fresh_dir(spark, "dedupe_events")
    result.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def duplicate_event_audit(spark, folder):
    """Event ids delivered more than once, with their number of copies."""
    return event_source.duplicate_event_audit(_table(spark, folder, "user_events"))


# ---- text logs ----------------------------------------------------------------------------------

def split_event_fields(spark, folder):
    """Split every log line into user, time text, type and payload; short lines are dropped."""
    return logs.split_event_fields(_table(spark, folder, "event_lines"), "drop")


def parse_event_time(spark, folder):
    """Split log lines with their time strictly parsed; malformed lines are dropped."""
    lines = _table(spark, folder, "event_lines")
    return logs.parse_event_time(logs.split_event_fields(lines, "drop"), "drop")


def quarantine_malformed_lines(spark, folder):
    """Every malformed log line with the reason it cannot be parsed."""
    return logs.quarantine_malformed_lines(_table(spark, folder, "event_lines"))


def ingest_log_to_table(spark, folder, out_dir: str | None = None):
    """Typed events partitioned by event date, plus a quarantine of malformed lines."""
    target = out_dir or session.fresh_dir(spark, "ingest_log_to_table")
    ingest_lines(_table(spark, folder, "event_lines"), target)
    return spark.read.parquet(f"{target}/events").select(
        "file_name", "line_no", "user_id", "ts", "event_type", "payload"
    )


def ingest_lines(lines: DataFrame, target: str) -> dict:
    """Write ``<target>/events`` (partitioned by ``event_date``) and ``<target>/quarantine``.

    Each line is classified by the same expression in both writes, so every
    line lands in exactly one output; parsing twice is cheaper than storing
    a copy of all lines. Counts are observed during the writes. A rerun
    replaces both outputs. Returns the counts of read, kept and quarantined
    lines.
    """
    from pyspark.sql import Observation

    classified = logs.classify_lines(lines)
    good = classified.filter(F.col("reason").isNull()).select(
        *[c for c in lines.columns if c != "value"], "user_id", "ts", "event_type", "payload",
        F.to_date(utc_wall_clock("ts")).alias("event_date"),
    )
    bad = classified.filter(F.col("reason").isNotNull()).select(*lines.columns, "reason")
    kept, quarantined = Observation("kept_lines"), Observation("quarantined_lines")
    good.observe(kept, F.count(F.lit(1)).alias("n")).write.mode("overwrite").partitionBy("event_date").parquet(
        f"{target}/events"
    )
    bad.observe(quarantined, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{target}/quarantine")
    n_kept, n_bad = kept.get["n"], quarantined.get["n"]
    return {"read": n_kept + n_bad, "kept": n_kept, "quarantined": n_bad}


def render_event_log(spark, folder, out_dir: str | None = None):
    """Write the event table as log lines and return them with their event ids."""
    rendered = logs.render_event_log(_table(spark, folder, "user_events"))
    target = out_dir or session.fresh_dir(spark, "render_event_log")
    rendered = session.materialize(rendered)
    logs.write_lines(rendered, target)
    return rendered


# ---- decisions and history ------------------------------------------------------------------

def flag_decisions(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """Whether each event is a decision of the spec."""
    raw = _table(spark, folder, "user_events")
    return history.flag_decisions(raw, _spec(spark, folder, spec_id)).select("event_id", "is_decision")


def order_user_events(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """Each user's events numbered from newest to oldest."""
    ranked = history.order_user_events(_events(spark, folder), _spec(spark, folder, spec_id))
    return ranked.select("user_id", "t_ms", "event_type", "recency_rank")


def latest_decision(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """Each deciding user's anchor: the latest decision and its type."""
    return history.latest_decision(_events(spark, folder), _spec(spark, folder, spec_id))


def history_before_decision(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """Every event at or before each user's anchor, with its gap, without a horizon."""
    hist = history.history_before_decision(_events(spark, folder).drop("payload"), _spec(spark, folder, spec_id))
    return hist.select("event_id", "user_id", "event_type", "decision_type", "decision_ms", "gap_ms")


def kept_history(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """The history inside the horizon, with gap, bucket and age weight per row."""
    kept = history.kept_history(_events(spark, folder).drop("payload"), _spec(spark, folder, spec_id))
    return kept.select("event_id", "user_id", "event_type", "decision_type", "gap_ms", "bucket", "weight")


def timeline_extent(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """How many buckets each user's timeline spans."""
    return history.timeline_extent(_events(spark, folder), _spec(spark, folder, spec_id))


# ---- totals, timelines and profiles ---------------------------------------------------------

def event_counts(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """Kept events per user and type."""
    return features.event_counts(_events(spark, folder), _spec(spark, folder, spec_id))


def event_weights(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """The totals report: kept events and their summed age weights per user and type."""
    return features.event_weights(_events(spark, folder), _spec(spark, folder, spec_id))


def bucket_counts(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """Kept events per user, type and bucket (sparse)."""
    return features.bucket_counts(_events(spark, folder), _spec(spark, folder, spec_id))


def dense_timeline(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """The timeline report: zero-filled kept counts per bucket for each user and type."""
    return features.dense_timeline(_events(spark, folder), _spec(spark, folder, spec_id))


def user_profiles(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """One nested profile per user: totals by type and per-bucket counts."""
    return features.user_profiles(_events(spark, folder), _spec(spark, folder, spec_id))


def stage_counts(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """Row counts of one look-back run."""
    return features.stage_counts(_events(spark, folder), _spec(spark, folder, spec_id))


def preview_profiles(spark, folder, spec_id=DEFAULT_SPEC_ID, n: int = 100):
    """The totals of the first users by id, as a quick look at a run."""
    events = _events(spark, folder)
    # Only the users shown are profiled.
    shown = events.select("user_id").distinct().orderBy("user_id").limit(n)
    theirs = history.attach_anchors(events, shown)
    return features.preview_profiles(features.user_profiles(theirs, _spec(spark, folder, spec_id)), n)


def format_totals(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """The totals report as text lines."""
    return reports.format_totals(event_weights(spark, folder, spec_id))


def format_timeline(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """The timeline report as text lines."""
    return reports.format_timeline(dense_timeline(spark, folder, spec_id))


def analyze_event_table(spark, folder, spec_id=DEFAULT_SPEC_ID, out_dir: str | None = None, on_malformed="drop",
                        num_partitions: int | None = None):
    """The whole look-back over the event table, written as typed tables and text reports.

    ``num_partitions`` sets the number of files of each text report.
    """
    target = out_dir or session.fresh_dir(spark, "analyze_event_table")
    return analyze.analyze_event_table(
        _table(spark, folder, "user_events"), _spec(spark, folder, spec_id), target, on_malformed, num_partitions
    )


def _written_reports(spark, folder, spec_id):
    target = session.fresh_dir(spark, "reports")
    analyze.analyze_event_table(_table(spark, folder, "user_events"), _spec(spark, folder, spec_id), target)
    return target


def parse_totals_report(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """A written totals text report read back into typed rows."""
    target = _written_reports(spark, folder, spec_id)
    return reports.parse_totals_report(spark, f"{target}/{reports.TOTALS_DIR}")


def parse_timeline_report(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """A written timeline text report read back into typed rows."""
    target = _written_reports(spark, folder, spec_id)
    return reports.parse_timeline_report(spark, f"{target}/{reports.TIMELINE_DIR}")


def report_consistency_check(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """Cross-checks of a written pair of reports before they are published."""
    target = _written_reports(spark, folder, spec_id)
    totals = spark.read.parquet(f"{target}/totals")
    timeline = spark.read.parquet(f"{target}/timeline")
    return reports.report_consistency_check(totals, timeline)


def analyze_all_specs(spark, folder, out_dir: str | None = None):
    """The look-back once per valid spec, all totals together, each spec's reports written."""
    target = out_dir or session.fresh_dir(spark, "analyze_all_specs")
    return analyze.analyze_all_specs(_table(spark, folder, "user_events"), _table(spark, folder, "analysis_specs"), target)


def user_sample_report(spark, folder, spec_id=DEFAULT_SPEC_ID, fraction: float = 0.01):
    """Totals for a reproducible md5-chosen sample of users."""
    events = _events(spark, folder).filter(explore.sampled_users("user_id", fraction))
    return features.event_weights(events, _spec(spark, folder, spec_id))


# ---- populations and joins ------------------------------------------------------------------

def decision_type_mix(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """How many users' anchor has each decision type, and its share."""
    return explore.decision_type_mix(latest_decision(spark, folder, spec_id))


def users_without_decision(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """Users with events but no decision at all."""
    events = _events(spark, folder, keep=("ts",))
    return explore.users_without_decision(events, _spec(spark, folder, spec_id))


def decisions_per_user(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """Per deciding user: number, kinds and time span of their decisions."""
    return explore.decisions_per_user(_events(spark, folder), _spec(spark, folder, spec_id))


def churn_vs_renew_type_profile(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """Average kept counts and weights per decider, by anchor type and event type."""
    events, spec = _events(spark, folder), _spec(spark, folder, spec_id)
    return explore.churn_vs_renew_type_profile(
        history.latest_decision(events, spec), features.event_weights(events, spec)
    )


def population_timeline(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """Kept counts summed over users by anchor type, event type and bucket."""
    return explore.population_timeline(history.sparse_history(_events(spark, folder), _spec(spark, folder, spec_id)))


def churn_share_by_plan(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """Deciders and churn share per tariff plan of the subscriber table."""
    return explore.churn_share_by_plan(latest_decision(spark, folder, spec_id), _table(spark, folder, "subscribers"))


def totals_by_market(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """Totals summed per folded sales market and event type."""
    return explore.totals_by_market(event_weights(spark, folder, spec_id), _table(spark, folder, "subscribers"))


def top_users_by_weight(spark, folder, spec_id=DEFAULT_SPEC_ID, k: int = 10):
    """The heaviest users by look-back weight for each event type."""
    return explore.top_users_by_weight(event_weights(spark, folder, spec_id), k)


def event_type_catalog(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """Every event type as written, with row and user counts and whether it is a decision."""
    return explore.event_type_catalog(_table(spark, folder, "user_events"), _spec(spark, folder, spec_id))


def event_type_variants(spark, folder):
    """Event types that differ only in case, white space or invisible characters."""
    return explore.event_type_variants(_table(spark, folder, "user_events"))


def late_arrival_profile(spark, folder):
    """How late events reach the collector, per event type."""
    return explore.late_arrival_profile(_table(spark, folder, "user_events"))


def user_activity_span(spark, folder):
    """Per user: events, event types and the period they cover."""
    return explore.user_activity_span(_events(spark, folder, keep=("ts",)))


def event_transition_counts(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """Counts of which event type follows which, up to and into the anchor."""
    return explore.event_transition_counts(_events(spark, folder), _spec(spark, folder, spec_id))


def pre_decision_silence(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """Per deciding user: history size and the gap of the last event before the decision."""
    return explore.pre_decision_silence(_events(spark, folder), _spec(spark, folder, spec_id))


def plan_retention_curve(spark, folder):
    """The share of each plan's subscribers that stays up to each contract age."""
    return retention.plan_retention_curve(_table(spark, folder, "user_events"), _table(spark, folder, "subscribers"))


def churn_odds_like_for_like(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """Events that go with a later churn among subscribers of the same plan, market and contract year."""
    events = event_source.normalize_event_table(event_source.dedupe_events(_table(spark, folder, "user_events")))
    events, spec = session.materialize(events.drop("payload")), _spec(spark, folder, spec_id)
    latest = session.materialize(history.latest_decision(events, spec))
    return retention.churn_odds_like_for_like(latest, features.event_counts(events, spec), _table(spark, folder, "subscribers"))


# ---- estimates ----------------------------------------------------------------------------------

def approx_distinct_users_per_type(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """Estimated distinct users per event type in the look-back window."""
    return approx.approx_distinct_users_per_type(bucket_counts(spark, folder, spec_id))


def approx_gap_quantiles(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """Estimated median, 90th and 99th percentile gaps per event type."""
    return approx.approx_gap_quantiles(kept_history(spark, folder, spec_id))


def approx_heavy_users(spark, folder):
    """Users holding at least one percent of all rows."""
    return approx.approx_heavy_users(_table(spark, folder, "user_events"))


def pre_decision_patterns(spark, folder, spec_id=DEFAULT_SPEC_ID, min_share: float = 0.01):
    """Ordered patterns of up to three event types before decisions, with their share of churners."""
    return patterns.pre_decision_patterns(_events(spark, folder), _spec(spark, folder, spec_id), min_share)


def report_revisions(spark, folder, spec_id=DEFAULT_SPEC_ID, cutoff=None):
    """Rows of the totals that events received since ``cutoff`` (default: the last 7 days) changed."""
    events = _events(spark, folder, keep=("received_at",))
    if cutoff is None:
        newest = _table(spark, folder, "user_events").agg(F.max("received_at").alias("newest"))
        cutoff = newest.select(F.col("newest") - F.expr("interval 7 days")).first()[0]
    return revisions.report_revisions(events, _spec(spark, folder, spec_id), F.col("received_at") < F.lit(cutoff))


# ---- models -------------------------------------------------------------------------------------

def churn_naive_bayes(spark, folder, spec_id=DEFAULT_SPEC_ID, out_dir: str | None = None):
    """A naive Bayes churn model on kept counts, saved as tables, and every decider's score."""
    events, spec = _events(spark, folder), _spec(spark, folder, spec_id)
    latest = session.materialize(history.latest_decision(events, spec))
    counts = session.materialize(features.event_counts(events, spec))
    priors, likelihoods = models.naive_bayes_model(latest, counts)
    target = out_dir or session.fresh_dir(spark, "churn_naive_bayes")
    priors.write.mode("overwrite").parquet(f"{target}/priors")
    likelihoods.write.mode("overwrite").parquet(f"{target}/likelihoods")
    return models.naive_bayes_scores(
        latest, counts, spark.read.parquet(f"{target}/priors"), spark.read.parquet(f"{target}/likelihoods")
    )


def churn_model_backtest(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """How well the churn model, fitted on earlier weeks, foretells each week's churns."""
    events, spec = _events(spark, folder), _spec(spark, folder, spec_id)
    latest = session.materialize(history.latest_decision(events, spec))
    return models.naive_bayes_backtest(latest, session.materialize(features.event_counts(events, spec)))


def churn_training_snapshots(spark, folder, spec_id: int = 3, label_days: int = 30, out_dir: str | None = None):
    """What was known about each user every Monday and what they decided next, stored by date."""
    events = _events(spark, folder, keep=("received_at",)).drop("payload")
    target = out_dir or session.fresh_dir(spark, "training_snapshots")
    table = snapshots.churn_training_snapshots(events, _spec(spark, folder, spec_id), label_days)
    table.hint("rebalance", F.col("snapshot_date")).write.partitionBy("snapshot_date").parquet(target)
    return spark.read.schema(snapshots.SNAPSHOTS).parquet(target).select("snapshot_date", "user_id", "totals", "label")


def score_undecided_users(spark, folder, spec_id=DEFAULT_SPEC_ID, as_of_ms: int | None = None, out_dir: str | None = None):
    """Churn scores of all users who have not decided by ``as_of_ms`` (default: the latest event).

    The model is fitted on the users who have, and stored beside the scores, which carry the time.
    """
    events, spec = _events(spark, folder), _spec(spark, folder, spec_id)
    if as_of_ms is None:
        as_of_ms = events.agg(F.coalesce(F.max("t_ms"), F.lit(0))).first()[0]
    past = events.filter(F.col("t_ms") <= as_of_ms)
    latest = session.materialize(history.latest_decision(past, spec))
    fitted = models.naive_bayes_model(latest, session.materialize(features.event_counts(past, spec)))
    target = out_dir or session.fresh_dir(spark, "undecided_users")
    stored = []
    for name, table in zip(("priors", "likelihoods"), fitted):
        table.write.parquet(f"{target}/{name}")
        stored.append(spark.read.schema(table.schema).parquet(f"{target}/{name}"))
    scores = models.score_undecided_users(past, spec, as_of_ms, *stored)
    scores.withColumn("as_of", F.timestamp_millis(F.lit(as_of_ms))).write.parquet(f"{target}/scores")
    return spark.read.parquet(f"{target}/scores").select("user_id", "n", "p_churn")


def churn_absorption_probability(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """Per event type, the chance that a user in it ends in each decision."""
    transitions = event_transition_counts(spark, folder, spec_id)
    return models.absorption_probabilities(transitions, ("Churn", "Renew"))


# ---- synthetic histories ------------------------------------------------------------------------

SYNTH_E, SYNTH_S, SYNTH_SEED = 500, 100, 7


def label_outcomes(spark, folder):
    """One Churn or Renew decision row per subscriber."""
    return synthetic.label_outcomes(_table(spark, folder, "subscribers"))


def backfill_event_times(spark, folder, events_per_user: int = SYNTH_E, seed: int = SYNTH_SEED):
    """Synthetic history times walking back from each decision."""
    outcomes = synthetic.label_outcomes(_table(spark, folder, "subscribers"))
    return synthetic.backfill_event_times(outcomes, events_per_user, seed)


def draw_event_types(spark, folder, events_per_user: int = SYNTH_E, drift_start: int = SYNTH_S, seed: int = SYNTH_SEED):
    """Synthetic history event types, drifting for churners."""
    outcomes = synthetic.label_outcomes(_table(spark, folder, "subscribers"))
    times = synthetic.backfill_event_times(outcomes, events_per_user, seed)
    drawn = synthetic.draw_event_types(
        synthetic.with_outcomes(times, outcomes), _table(spark, folder, "type_weights"), drift_start, events_per_user, seed
    )
    return drawn.select("user_id", "j", "event_type")


def synthesize_event_log(spark, folder, out_dir: str | None = None, events_per_user: int = SYNTH_E,
                         drift_start: int = SYNTH_S, seed: int = SYNTH_SEED, num_churn: int | None = None,
                         decision_ts=synthetic.DEFAULT_DECISION_TS):
    """A labelled synthetic event log written as text lines, and its rows.

    ``num_churn`` users (default: a share) churn at ``decision_ts``, all others renew then.
    """
    rows = synthetic.synthesize_event_log(
        _table(spark, folder, "subscribers"), _table(spark, folder, "type_weights"),
        num_churn, events_per_user, drift_start, seed, decision_ts,
    )
    rows = session.materialize(rows)
    target = out_dir or session.fresh_dir(spark, "synthesize_event_log")
    logs.write_lines(rows, target)
    return rows


def synthetic_type_share_by_depth(spark, folder, events_per_user: int = SYNTH_E, drift_start: int = SYNTH_S,
                                  seed: int = SYNTH_SEED):
    """Type shares of a synthetic log by outcome and depth band."""
    rows = synthetic.synthesize_event_log(
        _table(spark, folder, "subscribers"), _table(spark, folder, "type_weights"),
        None, events_per_user, drift_start, seed,
    )
    return synthetic.synthetic_type_share_by_depth(rows)


def synthetic_round_trip(spark, folder, spec_id=DEFAULT_SPEC_ID, out_dir: str | None = None,
                         events_per_user: int = SYNTH_E, drift_start: int = SYNTH_S, seed: int = SYNTH_SEED):
    """Generate a log into text files, read it back strictly, analyze it and write both reports."""
    target = out_dir or session.fresh_dir(spark, "synthetic_round_trip")
    synthesize_event_log(spark, folder, f"{target}/log", events_per_user, drift_start, seed)
    result, _ = analyze.analyze_log_files(
        spark, f"{target}/log", _spec(spark, folder, spec_id), f"{target}/reports", on_malformed="fail"
    )
    return result


def _deciders(spark, folder, spec):
    """The latest decisions and the sparse history before them, both stored."""
    events = _events(spark, folder)
    return session.materialize(history.latest_decision(events, spec)), session.materialize(history.sparse_history(events, spec))


def churn_classifier(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """A logistic-regression churn model on totals and timelines, scoring every decider."""
    latest, sparse = _deciders(spark, folder, _spec(spark, folder, spec_id))
    return models.churn_classifier(latest, session.materialize(models.look_back_features(sparse)))


def user_timeline_clusters(spark, folder, spec_id=DEFAULT_SPEC_ID, k: int = 4):
    """Deciders grouped by the shape of their pre-decision timelines."""
    spec = _spec(spark, folder, spec_id)
    latest, sparse = _deciders(spark, folder, spec)
    return models.user_timeline_clusters(session.materialize(models.timeline_shapes(latest, sparse, spec.last_kept_bucket + 1)), k)


def decision_cohort_timeline(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """The population timeline split by the calendar week of the anchor."""
    return explore.decision_cohort_timeline(history.sparse_history(_events(spark, folder), _spec(spark, folder, spec_id)))


def spec_sensitivity(spark, folder):
    """Per spec and event type, how the totals move across specs."""
    return explore.spec_sensitivity(
        analyze.analyze_all_specs(_table(spark, folder, "user_events"), _table(spark, folder, "analysis_specs"))
    )


def complaint_words_by_outcome(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """Words of complaint notes that are more typical of users who then churn than of those who renew."""
    return explore.complaint_words_by_outcome(
        history.kept_history(_events(spark, folder), _spec(spark, folder, spec_id))
    )


def decision_rate_after_event(spark, folder, spec_id=DEFAULT_SPEC_ID):
    """Per event type, how often a churn or renewal follows within a day, a week or a month."""
    return explore.decision_rate_after_event(_events(spark, folder), _spec(spark, folder, spec_id))
