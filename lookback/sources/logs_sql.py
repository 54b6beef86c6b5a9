"""Reference SQL (DuckDB) for the log-line parsers."""

def parts_cte(source: str) -> str:
    """CTEs ``lines``, ``parsed`` and ``timed`` over a query yielding file_name, line_no, value."""
    return """
lines AS (
  SELECT file_name, line_no, value, string_split(value, ',') AS f FROM ({source})),
parsed AS (
  SELECT *, regexp_extract(f[2], '^(\\d{{1,2}})/(\\d{{1,2}})/(\\d{{1,4}}) (\\d{{1,2}}):(\\d{{1,2}}):(\\d{{1,2}})$',
                           ['mo', 'd', 'y', 'h', 'mi', 's']) AS p
  FROM lines),
timed AS (
  SELECT *,
    CASE WHEN len(f) >= 4 AND p.mo <> ''
              AND p.mo::INT BETWEEN 1 AND 12 AND p.h::INT <= 23 AND p.mi::INT <= 59 AND p.s::INT <= 59
              AND p.d::INT BETWEEN 1 AND day(last_day(make_date(p.y::INT, p.mo::INT, 1)))
         THEN timezone('UTC', make_timestamp(p.y::INT, p.mo::INT, p.d::INT, p.h::INT, p.mi::INT, p.s::INT::DOUBLE))
    END AS ts
  FROM parsed)""".format(source=source)


_PARTS = parts_cte("SELECT file_name, line_no, value FROM event_lines")

SPLIT_EVENT_FIELDS_SQL = "WITH " + _PARTS + """
SELECT file_name, line_no, f[1] AS user_id, f[2] AS time_text, f[3] AS event_type, f[4] AS payload
FROM lines WHERE len(f) >= 4"""

PARSE_EVENT_TIME_SQL = "WITH " + _PARTS + """
SELECT file_name, line_no, f[1] AS user_id, ts, f[3] AS event_type, f[4] AS payload
FROM timed WHERE ts IS NOT NULL"""

QUARANTINE_MALFORMED_LINES_SQL = "WITH " + _PARTS + """
SELECT file_name, line_no, value, CASE WHEN len(f) < 4 THEN 'fields' ELSE 'time' END AS reason
FROM timed WHERE ts IS NULL"""

INGEST_LOG_TO_TABLE_SQL = PARSE_EVENT_TIME_SQL

RENDER_EVENT_LOG_SQL = """
SELECT event_id,
       user_id || ',' || strftime(timezone('UTC', ts), '%m/%d/%Y %H:%M:%S') || ',' || event_type || ',' || coalesce(payload, '') AS value
FROM user_events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL"""
