"""Reference SQL (DuckDB) for totals, histograms, timelines and reports (spec_id 2)."""

from lookback.operators.history_sql import LOOKBACK_PREFIX


def _exact_sum(x: str) -> str:
    # The same exact integer split of each weight as the library's sums.
    return (
        f"((sum(floor({x} * 65536)::BIGINT)::DOUBLE"
        f" + sum(floor(({x} * 65536 - floor({x} * 65536)) * 4294967296)::BIGINT)::DOUBLE / 4294967296.0)"
        f" / 65536.0)"
    )

EVENT_COUNTS_SQL = LOOKBACK_PREFIX + """
SELECT user_id, event_type, count(*)::BIGINT AS n FROM kept GROUP BY user_id, event_type"""

EVENT_WEIGHTS_SQL = LOOKBACK_PREFIX + """
SELECT user_id, event_type, count(*)::BIGINT AS n, """ + _exact_sum("weight") + """ AS weight
FROM kept GROUP BY user_id, event_type"""

BUCKET_COUNTS_SQL = LOOKBACK_PREFIX + """
SELECT user_id, event_type, bucket::BIGINT AS bucket, count(*)::BIGINT AS n
FROM kept GROUP BY user_id, event_type, bucket"""

DENSE_CTE = """
dense AS (
  SELECT k.user_id, k.event_type, count(*)::BIGINT AS n, """ + _exact_sum("weight") + """ AS weight,
         list_transform(range(0, max(x.last_bucket) + 1),
                        lambda i: list_count(list_filter(list(k.bucket), lambda b: b = i))::BIGINT) AS counts
  FROM kept k JOIN ext x ON k.user_id = x.user_id GROUP BY k.user_id, k.event_type)"""

_DENSE = LOOKBACK_PREFIX + "," + DENSE_CTE

DENSE_TIMELINE_SQL = _DENSE + """
SELECT user_id, event_type, counts FROM dense"""

ANALYZE_EVENT_TABLE_SQL = _DENSE + """
SELECT user_id, event_type, n, weight, counts FROM dense"""

FORMAT_TIMELINE_SQL = _DENSE + """
SELECT user_id, event_type,
       user_id || ',' || event_type || ',0,' || array_to_string(list_transform(counts, lambda c: c::VARCHAR || ','), '') AS value
FROM dense"""

STAGE_COUNTS_SQL = LOOKBACK_PREFIX + """,
tot AS (SELECT DISTINCT user_id, event_type FROM kept)
SELECT (SELECT count(*) FROM ev)::BIGINT AS n_events,
       (SELECT count(DISTINCT user_id) FROM ev)::BIGINT AS n_users,
       (SELECT count(*) FROM tot)::BIGINT AS n_timeline_rows,
       (SELECT count(*) FROM tot)::BIGINT AS n_totals_rows"""

POPULATION_TIMELINE_SQL = LOOKBACK_PREFIX + """
SELECT a_type AS decision_type, event_type, bucket::BIGINT AS bucket, count(*)::BIGINT AS n,
       count(DISTINCT user_id)::BIGINT AS users
FROM kept GROUP BY ALL"""

TOP_USERS_BY_WEIGHT_SQL = LOOKBACK_PREFIX + """,
tot AS (SELECT user_id, event_type, count(*)::BIGINT AS n, """ + _exact_sum("weight") + """ AS weight
        FROM kept GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY event_type ORDER BY weight DESC, user_id ASC) AS rk FROM tot)
SELECT event_type, rk::INTEGER AS rank, user_id, n, weight FROM ranked WHERE rk <= 10"""

CHURN_VS_RENEW_TYPE_PROFILE_SQL = LOOKBACK_PREFIX + """,
tot AS (SELECT user_id, event_type, count(*) AS n, """ + _exact_sum("weight") + """ AS weight
        FROM kept GROUP BY ALL),
dec AS (SELECT a_type AS decision_type, count(*) AS deciders FROM anchor GROUP BY 1)
SELECT a.a_type AS decision_type, t.event_type, d.deciders::BIGINT AS deciders,
       count(*)::BIGINT AS users_with, sum(t.n) / d.deciders AS mean_n, """ + _exact_sum("t.weight") + """ / d.deciders AS mean_weight
FROM tot t JOIN anchor a ON t.user_id = a.user_id JOIN dec d ON d.decision_type = a.a_type
GROUP BY a.a_type, t.event_type, d.deciders"""

CHURN_SHARE_BY_PLAN_SQL = LOOKBACK_PREFIX + """
SELECT s.plan, count(*)::BIGINT AS deciders, count(*) FILTER (WHERE a.a_type = 'Churn')::BIGINT AS churners,
       count(*) FILTER (WHERE a.a_type = 'Churn') / count(*) AS churn_share
FROM anchor a JOIN subscribers s ON s.user_id = a.user_id GROUP BY s.plan"""

TOTALS_BY_MARKET_SQL = LOOKBACK_PREFIX + """,
tot AS (SELECT user_id, event_type, count(*) AS n, """ + _exact_sum("weight") + """ AS weight
        FROM kept GROUP BY ALL)
SELECT lower(regexp_replace(s.market, '^\\s+|\\s+$', '', 'g')) AS market_key, t.event_type,
       count(DISTINCT t.user_id)::BIGINT AS users, sum(t.n)::BIGINT AS n,
       """ + _exact_sum("t.weight") + """ AS weight
FROM tot t JOIN subscribers s ON s.user_id = t.user_id GROUP BY ALL"""

PREVIEW_PROFILES_SQL = LOOKBACK_PREFIX + """,
first_users AS (SELECT DISTINCT user_id FROM ev ORDER BY user_id LIMIT 100)
SELECT user_id, event_type, count(*)::BIGINT AS n, """ + _exact_sum("weight") + """ AS weight
FROM kept WHERE user_id IN (SELECT user_id FROM first_users) GROUP BY user_id, event_type"""

USER_SAMPLE_REPORT_SQL = LOOKBACK_PREFIX + """
SELECT user_id, event_type, count(*)::BIGINT AS n, """ + _exact_sum("weight") + """ AS weight
FROM kept WHERE ('0x' || substr(md5(user_id), 1, 8))::UBIGINT < 0.01 * 4294967296
GROUP BY user_id, event_type"""

ANALYZE_ALL_SPECS_SQL = """
WITH spec AS (
  SELECT spec_id, list_filter(string_split(decision_types, ','), lambda x: x <> '') AS d,
         bucket_seconds * 1000 AS w, num_intervals AS nn, aging_seconds * 1000 AS u,
         coalesce(aging_rate, 0.65) AS r
  FROM analysis_specs
  WHERE bucket_seconds > 0 AND num_intervals >= 0 AND aging_seconds > 0
    AND len(list_filter(string_split(decision_types, ','), lambda x: x <> '')) > 0),
ev AS (
  SELECT s.spec_id, e.event_id, e.user_id, e.event_type, epoch_us(e.ts) // 1000 AS t_ms,
         list_contains(s.d, e.event_type) AS is_dec
  FROM user_events e, spec s
  WHERE e.user_id IS NOT NULL AND e.ts IS NOT NULL AND e.event_type IS NOT NULL),
mt AS (SELECT spec_id, user_id, max(t_ms) AS a_ms FROM ev WHERE is_dec GROUP BY spec_id, user_id),
anchor AS (
  SELECT mt.spec_id, mt.user_id, mt.a_ms, max(ev.event_type) AS a_type
  FROM mt JOIN ev ON ev.spec_id = mt.spec_id AND ev.user_id = mt.user_id AND ev.t_ms = mt.a_ms AND ev.is_dec
  GROUP BY mt.spec_id, mt.user_id, mt.a_ms),
hrows AS (
  SELECT e.*, a.a_ms, a.a_type, a.a_ms - e.t_ms AS gap_ms,
         (e.t_ms = a.a_ms AND e.event_type = a.a_type) AS is_a,
         row_number() OVER (PARTITION BY e.spec_id, e.user_id, e.t_ms, e.event_type ORDER BY e.event_id DESC) AS rn
  FROM ev e JOIN anchor a ON e.spec_id = a.spec_id AND e.user_id = a.user_id WHERE e.t_ms <= a.a_ms),
hist AS (SELECT h.*, s.w, s.nn, s.u, s.r FROM hrows h JOIN spec s ON s.spec_id = h.spec_id WHERE NOT (is_a AND rn = 1)),
kept AS (
  SELECT hist.*, gap_ms / (1 + r * floor(gap_ms / u)) AS weight FROM hist WHERE gap_ms // w <= nn + 1),
ext AS (SELECT spec_id, user_id, least(max(gap_ms) // max(w), max(nn) + 1) AS last_bucket FROM hist GROUP BY spec_id, user_id)
SELECT k.spec_id, k.user_id, k.event_type, count(*)::BIGINT AS n, """ + _exact_sum("k.weight") + """ AS weight,
       (max(x.last_bucket) + 1)::BIGINT AS timeline_length
FROM kept k JOIN ext x ON x.spec_id = k.spec_id AND x.user_id = k.user_id
GROUP BY k.spec_id, k.user_id, k.event_type"""

DECISION_COHORT_TIMELINE_SQL = LOOKBACK_PREFIX + """
SELECT CAST(date_trunc('week', make_timestamp(a_ms * 1000)) AS DATE) AS cohort_week, a_type AS decision_type,
       event_type, bucket::BIGINT AS bucket, count(*)::BIGINT AS n, count(DISTINCT user_id)::BIGINT AS users
FROM kept GROUP BY ALL"""

SPEC_SENSITIVITY_SQL = """
WITH t AS (""" + ANALYZE_ALL_SPECS_SQL + """)
SELECT spec_id, event_type, count(DISTINCT user_id)::BIGINT AS users, sum(n)::BIGINT AS n,
       """ + _exact_sum("weight") + """ AS weight
FROM t GROUP BY spec_id, event_type"""
