"""Each job against its independent DuckDB formulation at sf0.01."""

import os

import pytest

from lookback import spec_sql
from lookback.operators import features_sql, history_sql, synthetic_sql
from lookback.plans import jobs
from lookback.sources import events_sql, logs_sql

from compare import assert_same_rows, duck

CASES = {
    "validate_specs": (jobs.validate_specs, spec_sql.VALIDATE_SPECS_SQL),
    "normalize_event_table": (jobs.normalize_event_table, events_sql.NORMALIZE_EVENT_TABLE_SQL),
    "duplicate_event_audit": (jobs.duplicate_event_audit, events_sql.DUPLICATE_EVENT_AUDIT_SQL),
    "dedupe_events": (jobs.dedupe_events, events_sql.DEDUPE_EVENTS_SQL),
    "validate_event_table": (jobs.validate_event_table, events_sql.VALIDATE_EVENT_TABLE_SQL),
    "event_type_catalog": (jobs.event_type_catalog, events_sql.EVENT_TYPE_CATALOG_SQL),
    "late_arrival_profile": (jobs.late_arrival_profile, events_sql.LATE_ARRIVAL_PROFILE_SQL),
    "user_activity_span": (jobs.user_activity_span, events_sql.USER_ACTIVITY_SPAN_SQL),
    "approx_heavy_users": (jobs.approx_heavy_users, events_sql.APPROX_HEAVY_USERS_SQL),
    "split_event_fields": (jobs.split_event_fields, logs_sql.SPLIT_EVENT_FIELDS_SQL),
    "parse_event_time": (jobs.parse_event_time, logs_sql.PARSE_EVENT_TIME_SQL),
    "quarantine_malformed_lines": (jobs.quarantine_malformed_lines, logs_sql.QUARANTINE_MALFORMED_LINES_SQL),
    "ingest_log_to_table": (jobs.ingest_log_to_table, logs_sql.INGEST_LOG_TO_TABLE_SQL),
    "render_event_log": (jobs.render_event_log, logs_sql.RENDER_EVENT_LOG_SQL),
    "flag_decisions": (jobs.flag_decisions, history_sql.FLAG_DECISIONS_SQL),
    "order_user_events": (jobs.order_user_events, history_sql.ORDER_USER_EVENTS_SQL),
    "latest_decision": (jobs.latest_decision, history_sql.LATEST_DECISION_SQL),
    "history_before_decision": (jobs.history_before_decision, history_sql.HISTORY_BEFORE_DECISION_SQL),
    "kept_history": (jobs.kept_history, history_sql.KEPT_HISTORY_SQL),
    "timeline_extent": (jobs.timeline_extent, history_sql.TIMELINE_EXTENT_SQL),
    "decisions_per_user": (jobs.decisions_per_user, history_sql.DECISIONS_PER_USER_SQL),
    "users_without_decision": (jobs.users_without_decision, history_sql.USERS_WITHOUT_DECISION_SQL),
    "pre_decision_silence": (jobs.pre_decision_silence, history_sql.PRE_DECISION_SILENCE_SQL),
    "decision_type_mix": (jobs.decision_type_mix, history_sql.DECISION_TYPE_MIX_SQL),
    "event_transition_counts": (jobs.event_transition_counts, history_sql.EVENT_TRANSITION_COUNTS_SQL),
    "event_counts": (jobs.event_counts, features_sql.EVENT_COUNTS_SQL),
    "event_weights": (jobs.event_weights, features_sql.EVENT_WEIGHTS_SQL),
    "bucket_counts": (jobs.bucket_counts, features_sql.BUCKET_COUNTS_SQL),
    "dense_timeline": (jobs.dense_timeline, features_sql.DENSE_TIMELINE_SQL),
    "analyze_event_table": (jobs.analyze_event_table, features_sql.ANALYZE_EVENT_TABLE_SQL),
    "format_timeline": (jobs.format_timeline, features_sql.FORMAT_TIMELINE_SQL),
    "parse_totals_report": (jobs.parse_totals_report, features_sql.EVENT_WEIGHTS_SQL),
    "parse_timeline_report": (jobs.parse_timeline_report, features_sql.DENSE_TIMELINE_SQL),
    "stage_counts": (jobs.stage_counts, features_sql.STAGE_COUNTS_SQL),
    "population_timeline": (jobs.population_timeline, features_sql.POPULATION_TIMELINE_SQL),
    "top_users_by_weight": (jobs.top_users_by_weight, features_sql.TOP_USERS_BY_WEIGHT_SQL),
    "churn_vs_renew_type_profile": (jobs.churn_vs_renew_type_profile, features_sql.CHURN_VS_RENEW_TYPE_PROFILE_SQL),
    "churn_share_by_plan": (jobs.churn_share_by_plan, features_sql.CHURN_SHARE_BY_PLAN_SQL),
    "totals_by_market": (jobs.totals_by_market, features_sql.TOTALS_BY_MARKET_SQL),
    "preview_profiles": (jobs.preview_profiles, features_sql.PREVIEW_PROFILES_SQL),
    "user_sample_report": (jobs.user_sample_report, features_sql.USER_SAMPLE_REPORT_SQL),
    "analyze_all_specs": (jobs.analyze_all_specs, features_sql.ANALYZE_ALL_SPECS_SQL),
    "event_type_variants": (jobs.event_type_variants, events_sql.EVENT_TYPE_VARIANTS_SQL),
    "label_outcomes": (jobs.label_outcomes, synthetic_sql.LABEL_OUTCOMES_SQL),
    "decision_cohort_timeline": (jobs.decision_cohort_timeline, features_sql.DECISION_COHORT_TIMELINE_SQL),
    "spec_sensitivity": (jobs.spec_sensitivity, features_sql.SPEC_SENSITIVITY_SQL),
    "complaint_words_by_outcome": (jobs.complaint_words_by_outcome, history_sql.COMPLAINT_WORDS_BY_OUTCOME_SQL),
    "decision_rate_after_event": (jobs.decision_rate_after_event, history_sql.DECISION_RATE_AFTER_EVENT_SQL),
}

# Which of several identical anchor rows is the anchor is open; both formulations
# take the one with the largest event id, so even event ids must agree.
IGNORE_COLUMNS: dict[str, set[str]] = {}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, tables, name):
    folder = os.path.join(data_dir, tables)
    job, sql = CASES[name]
    df = job(spark, folder)
    cols, expected = duck(folder, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    skip = IGNORE_COLUMNS.get(name, set())
    keep = [i for i, c in enumerate(cols) if c not in skip]
    got = [tuple(r[i] for i in keep) for r in df.collect()]
    exp = [tuple(r[i] for i in keep) for r in expected]
    # Weight sums are exact, so every value must agree to the last bit.
    assert_same_rows(got, exp, rel=0)
