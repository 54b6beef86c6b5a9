"""Reference SQL (DuckDB) for the history operators, with the default spec (spec_id 2).

Written independently of the Spark plan: the anchor is a ``max`` joined back
to the decisions, and exactly one anchor row is removed with ``row_number``.
Tables are expected as views named after them.
"""

SPEC_CTE = """
spec AS (
  SELECT list_filter(string_split(decision_types, ','), lambda x: x <> '') AS d,
         bucket_seconds * 1000 AS w, num_intervals AS nn, aging_seconds * 1000 AS u,
         coalesce(aging_rate, 0.65) AS r
  FROM analysis_specs WHERE spec_id = 2)"""

EVENTS_CTE = """
ev AS (
  SELECT event_id, user_id, event_type, payload, ts, epoch_us(ts) // 1000 AS t_ms,
         list_contains((SELECT d FROM spec), event_type) AS is_dec
  FROM user_events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL)"""

ANCHOR_CTE = """
mt AS (SELECT user_id, max(t_ms) AS a_ms FROM ev WHERE is_dec GROUP BY user_id),
anchor AS (
  SELECT mt.user_id, mt.a_ms, max(ev.event_type) AS a_type
  FROM mt JOIN ev ON ev.user_id = mt.user_id AND ev.t_ms = mt.a_ms AND ev.is_dec
  GROUP BY mt.user_id, mt.a_ms)"""

HISTORY_CTE = """
hrows AS (
  SELECT e.*, a.a_ms, a.a_type, a.a_ms - e.t_ms AS gap_ms,
         (e.t_ms = a.a_ms AND e.event_type = a.a_type) AS is_a,
         row_number() OVER (PARTITION BY e.user_id, e.t_ms, e.event_type ORDER BY e.event_id DESC) AS rn
  FROM ev e JOIN anchor a ON e.user_id = a.user_id WHERE e.t_ms <= a.a_ms),
hist AS (SELECT * FROM hrows WHERE NOT (is_a AND rn = 1)),
kept AS (
  SELECT hist.*, gap_ms // (SELECT w FROM spec) AS bucket,
         gap_ms / (1 + (SELECT r FROM spec) * floor(gap_ms / (SELECT u FROM spec))) AS weight
  FROM hist WHERE gap_ms // (SELECT w FROM spec) <= (SELECT nn FROM spec) + 1),
ext AS (
  SELECT user_id, least(max(gap_ms) // (SELECT w FROM spec), (SELECT nn FROM spec) + 1) AS last_bucket
  FROM hist GROUP BY user_id)"""

LOOKBACK_PREFIX = "WITH " + ",".join([SPEC_CTE, EVENTS_CTE, ANCHOR_CTE, HISTORY_CTE])

LATEST_DECISION_SQL = LOOKBACK_PREFIX + """
SELECT user_id, a_ms::BIGINT AS decision_ms, a_type AS decision_type FROM anchor"""

FLAG_DECISIONS_SQL = "WITH " + SPEC_CTE + """
SELECT event_id, coalesce(list_contains((SELECT d FROM spec), event_type), false) AS is_decision
FROM user_events"""

ORDER_USER_EVENTS_SQL = "WITH " + ",".join([SPEC_CTE, EVENTS_CTE]) + """
SELECT user_id, t_ms::BIGINT AS t_ms, event_type,
       row_number() OVER (PARTITION BY user_id ORDER BY t_ms DESC, is_dec DESC, event_type DESC)::BIGINT AS recency_rank
FROM ev"""

HISTORY_BEFORE_DECISION_SQL = LOOKBACK_PREFIX + """
SELECT event_id, user_id, event_type, a_type AS decision_type, a_ms::BIGINT AS decision_ms, gap_ms::BIGINT AS gap_ms
FROM hist"""

KEPT_HISTORY_SQL = LOOKBACK_PREFIX + """
SELECT event_id, user_id, event_type, a_type AS decision_type, gap_ms::BIGINT AS gap_ms,
       bucket::BIGINT AS bucket, weight::DOUBLE AS weight
FROM kept"""

TIMELINE_EXTENT_SQL = LOOKBACK_PREFIX + """
SELECT user_id, last_bucket::BIGINT AS last_bucket FROM ext"""

DECISIONS_PER_USER_SQL = "WITH " + ",".join([SPEC_CTE, EVENTS_CTE]) + """
SELECT user_id, count(*)::BIGINT AS n_decisions, count(DISTINCT event_type)::BIGINT AS n_types,
       min(t_ms)::BIGINT AS first_ms, max(t_ms)::BIGINT AS last_ms
FROM ev WHERE is_dec GROUP BY user_id"""

USERS_WITHOUT_DECISION_SQL = "WITH " + ",".join([SPEC_CTE, EVENTS_CTE]) + """
SELECT user_id, count(*)::BIGINT AS n_events, min(ts) AS first_ts, max(ts) AS last_ts
FROM ev GROUP BY user_id HAVING NOT bool_or(is_dec)"""

PRE_DECISION_SILENCE_SQL = LOOKBACK_PREFIX + """
SELECT a.user_id, a.a_type AS decision_type, count(h.user_id)::BIGINT AS n_history,
       min(h.gap_ms)::BIGINT AS last_gap_ms
FROM anchor a LEFT JOIN hist h ON h.user_id = a.user_id
GROUP BY a.user_id, a.a_type"""

DECISION_TYPE_MIX_SQL = LOOKBACK_PREFIX + """
SELECT a_type AS decision_type, count(*)::BIGINT AS users,
       count(*) / sum(count(*)) OVER () AS share
FROM anchor GROUP BY a_type"""

EVENT_TRANSITION_COUNTS_SQL = LOOKBACK_PREFIX + """,
seq AS (
  SELECT user_id, event_type, false AS to_anchor_row, t_ms, is_dec FROM hist
  UNION ALL
  SELECT a.user_id, a.a_type, true, a.a_ms, true FROM anchor a WHERE a.user_id IN (SELECT user_id FROM hist)),
nxt AS (
  SELECT event_type AS from_type,
         lead(event_type) OVER (PARTITION BY user_id ORDER BY to_anchor_row, t_ms, is_dec, event_type) AS to_type,
         lead(to_anchor_row) OVER (PARTITION BY user_id ORDER BY to_anchor_row, t_ms, is_dec, event_type) AS to_anchor
  FROM seq)
SELECT from_type, to_type, to_anchor, count(*)::BIGINT AS n FROM nxt WHERE to_type IS NOT NULL
GROUP BY ALL"""

COMPLAINT_WORDS_BY_OUTCOME_SQL = LOOKBACK_PREFIX + r""",
notes AS (
  SELECT a_type = 'Churn' AS churned, list_distinct(regexp_extract_all(lower(payload), '[\p{L}\p{M}\p{Nd}]+')) AS ws
  FROM kept WHERE event_type = 'Complaint' AND payload IS NOT NULL AND a_type IN ('Churn', 'Renew')),
total AS (SELECT count(*) FILTER (churned) AS c_all, count(*) FILTER (NOT churned) AS r_all FROM notes),
words AS (
  SELECT word, count(*) FILTER (churned) AS c, count(*) FILTER (NOT churned) AS r
  FROM (SELECT churned, unnest(ws) AS word FROM notes) GROUP BY word)
SELECT word, c AS churn_notes, r AS renew_notes,
       ((c + 0.5::DOUBLE) * (r_all - r + 0.5::DOUBLE)) / ((c_all - c + 0.5::DOUBLE) * (r + 0.5::DOUBLE)) AS odds_ratio
FROM words, total"""

DECISION_RATE_AFTER_EVENT_SQL = "WITH " + ",".join([SPEC_CTE, EVENTS_CTE]) + """,
dec AS (SELECT user_id, t_ms, max(event_type) AS kind FROM ev WHERE is_dec GROUP BY ALL),
nxt AS (
  SELECT e.event_type, e.t_ms, d.t_ms - e.t_ms AS wait, d.kind
  FROM (SELECT * FROM ev WHERE NOT is_dec) e ASOF LEFT JOIN dec d ON e.user_id = d.user_id AND e.t_ms < d.t_ms)
SELECT event_type, h::INTEGER AS horizon_days, count(*) AS n,
       count(*) FILTER (kind = 'Churn' AND wait <= h * 86400000) AS churned,
       count(*) FILTER (kind = 'Renew' AND wait <= h * 86400000) AS renewed,
       count(*) FILTER (kind = 'Churn' AND wait <= h * 86400000) / count(*) AS churn_rate
FROM nxt, (SELECT unnest([1, 7, 30])::BIGINT AS h)
WHERE t_ms + h * 86400000 <= (SELECT max(t_ms) FROM ev)
GROUP BY event_type, h"""
