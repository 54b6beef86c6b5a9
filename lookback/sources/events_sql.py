"""Reference SQL (DuckDB) for the event-table readers and checks."""

NORMALIZE_EVENT_TABLE_SQL = """
SELECT event_id, user_id, event_type, payload, (epoch_us(ts) // 1000)::BIGINT AS t_ms
FROM user_events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL"""

DUPLICATE_EVENT_AUDIT_SQL = """
SELECT event_id, first(user_id) FILTER (WHERE user_id IS NOT NULL) AS user_id, count(*)::BIGINT AS copies
FROM user_events GROUP BY event_id HAVING count(*) > 1"""

DEDUPE_EVENTS_SQL = """
SELECT DISTINCT ON (event_id) event_id, user_id, ts, event_type, payload, received_at FROM user_events"""

VALIDATE_EVENT_TABLE_SQL = """
WITH dup AS (
  SELECT coalesce(sum(c - 1), 0) AS n FROM (
    SELECT count(*) AS c FROM user_events GROUP BY event_id, user_id, ts, event_type, payload, received_at))
SELECT 'null_user_id' AS problem, count(*) FILTER (WHERE user_id IS NULL)::BIGINT AS n FROM user_events
UNION ALL SELECT 'null_ts', count(*) FILTER (WHERE ts IS NULL)::BIGINT FROM user_events
UNION ALL SELECT 'null_event_type', count(*) FILTER (WHERE event_type IS NULL)::BIGINT FROM user_events
UNION ALL SELECT 'repeated_row', (SELECT n FROM dup)::BIGINT
UNION ALL SELECT 'arrived_before_event', count(*) FILTER (WHERE received_at < ts)::BIGINT FROM user_events"""

EVENT_TYPE_CATALOG_SQL = """
SELECT event_type, count(*)::BIGINT AS n_rows, count(DISTINCT user_id)::BIGINT AS n_users,
       list_contains((SELECT list_filter(string_split(decision_types, ','), lambda x: x <> '')
                      FROM analysis_specs WHERE spec_id = 2), event_type) AS is_decision
FROM user_events WHERE event_type IS NOT NULL GROUP BY event_type"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH l AS (SELECT event_type, (epoch_us(received_at) - epoch_us(ts)) / 1000000.0 AS late
           FROM user_events WHERE ts IS NOT NULL AND event_type IS NOT NULL)
SELECT event_type, count(*)::BIGINT AS n, count(*) FILTER (WHERE late < 0)::BIGINT AS n_early,
       count(*) FILTER (WHERE late > 3600)::BIGINT AS n_over_hour, max(late)::DOUBLE AS max_lateness_s
FROM l GROUP BY event_type"""

USER_ACTIVITY_SPAN_SQL = """
SELECT user_id, count(*)::BIGINT AS n_events, count(DISTINCT event_type)::BIGINT AS n_types,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM user_events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL GROUP BY user_id"""

APPROX_HEAVY_USERS_SQL = """
WITH u AS (SELECT user_id, count(*) AS n FROM user_events WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT user_id, n::BIGINT AS n_est FROM u WHERE n >= 0.01 * (SELECT sum(n) FROM u)"""

EVENT_TYPE_VARIANTS_SQL = """
WITH t AS (
  SELECT event_type,
         lower(regexp_replace(regexp_replace(event_type, '[\\s\\p{Z}\\x{0B}\\x{85}]', '', 'g'),
                              '[\\x{200B}\\x{200C}\\x{200D}\\x{2060}\\x{FEFF}]', '', 'g')) AS folded
  FROM user_events WHERE event_type IS NOT NULL)
SELECT folded, list_sort(list(DISTINCT event_type)) AS variants, count(*)::BIGINT AS n_rows
FROM t GROUP BY folded HAVING count(DISTINCT event_type) >= 2"""
