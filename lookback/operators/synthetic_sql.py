"""Reference SQL (DuckDB) for the synthetic outcome labels (default parameters)."""

LABEL_OUTCOMES_SQL = """
WITH u AS (
  SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS rk, count(*) OVER () AS total FROM subscribers)
SELECT user_id, 0::BIGINT AS j, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS ts,
       CASE WHEN rk < (total * 3) // 10 THEN 'Churn' ELSE 'Renew' END AS event_type, '000' AS payload
FROM u"""
