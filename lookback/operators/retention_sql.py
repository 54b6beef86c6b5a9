"""Reference SQL (DuckDB) for the retention operators, with the default spec (spec_id 2)."""

from lookback.operators.history_sql import SPEC_CTE

PLAN_RETENTION_CURVE_SQL = """
WITH span AS (SELECT min(epoch_us(received_at)) AS s, max(epoch_us(received_at)) AS e FROM user_events),
people AS (
  SELECT DISTINCT user_id, plan, epoch_us(activated_at) AS born, greatest(epoch_us(activated_at), s) AS start, e
  FROM subscribers, span WHERE activated_at IS NOT NULL AND epoch_us(activated_at) <= e),
watched AS (
  SELECT p.user_id, p.plan, p.born, p.start, p.e, min(epoch_us(u.ts)) AS churn
  FROM people p LEFT JOIN user_events u
    ON u.user_id = p.user_id AND u.event_type = 'Churn' AND epoch_us(u.ts) BETWEEN p.start AND p.e
  GROUP BY ALL),
ages AS (
  SELECT plan, (start - born) // 86400000000 AS a, (coalesce(churn, e) - born) // 86400000000 AS b, churn IS NOT NULL AS left_us
  FROM watched),
steps AS (SELECT plan, b AS age_days, count(*) AS churned FROM ages WHERE left_us GROUP BY ALL),
risk AS (
  SELECT s.plan, s.age_days, s.churned, count(*) AS at_risk
  FROM steps s JOIN ages g ON g.plan IS NOT DISTINCT FROM s.plan AND s.age_days BETWEEN g.a AND g.b GROUP BY ALL)
SELECT plan, age_days, at_risk, churned,
       product(1 - churned / at_risk) OVER (PARTITION BY plan ORDER BY age_days) AS retained
FROM risk
"""

CHURN_ODDS_LIKE_FOR_LIKE_SQL = f"""
WITH {SPEC_CTE},
once AS (SELECT DISTINCT ON (event_id) * FROM user_events),
ev AS (
  SELECT user_id, event_type, event_id, epoch_us(ts) // 1000 AS t, list_contains((SELECT d FROM spec), event_type) AS dec
  FROM once WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY dec DESC, t DESC, event_type DESC, event_id DESC) AS r FROM ev),
anchor AS (SELECT user_id, event_type AS label, event_id, t FROM ranked WHERE r = 1 AND dec),
people AS (
  SELECT DISTINCT user_id, struct_pack(p := coalesce(plan, '-'), m := coalesce(lower(trim(market)), '-'),
                                       y := coalesce(year(activated_at AT TIME ZONE 'UTC'), 0)) AS g FROM subscribers),
users AS (SELECT user_id, g, label = 'Churn' AS churned FROM anchor JOIN people USING (user_id) WHERE label IN ('Churn', 'Renew')),
shows AS (
  SELECT DISTINCT e.user_id, e.event_type FROM ev e JOIN anchor a ON e.user_id = a.user_id
  WHERE e.t <= a.t AND e.event_id <> a.event_id AND a.t - e.t < (SELECT (nn + 2) * w FROM spec)),
types AS (SELECT DISTINCT event_type FROM shows JOIN users USING (user_id)),
cells AS (
  SELECT ty.event_type, u.g, count(*)::DOUBLE AS n,
         count(*) FILTER (s.user_id IS NOT NULL AND churned)::DOUBLE AS a, count(*) FILTER (s.user_id IS NOT NULL AND NOT churned)::DOUBLE AS b,
         count(*) FILTER (s.user_id IS NULL AND churned)::DOUBLE AS c, count(*) FILTER (s.user_id IS NULL AND NOT churned)::DOUBLE AS d
  FROM users u CROSS JOIN types ty LEFT JOIN shows s ON s.user_id = u.user_id AND s.event_type = ty.event_type GROUP BY ALL)
SELECT event_type, sum(a + b)::BIGINT AS users, round(sum(a) * sum(d) / nullif(sum(b) * sum(c), 0), 6) AS crude_odds,
       round(sum(a * d / n) / nullif(sum(b * c / n), 0), 6) AS adjusted_odds,
       round(pow(sum(CASE WHEN n > 1 THEN a - (a + b) * (a + c) / n ELSE 0 END), 2)
             / nullif(sum(CASE WHEN n > 1 THEN (a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1)) ELSE 0 END), 0), 6) AS chi_square
FROM cells GROUP BY event_type
"""
