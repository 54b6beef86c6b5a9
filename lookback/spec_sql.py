"""Reference SQL (DuckDB) for parameter validation."""

VALIDATE_SPECS_SQL = """
WITH p AS (
  SELECT spec_id,
         list_filter([CASE WHEN bucket_seconds <= 0 THEN 'bucket_seconds' END,
                      CASE WHEN num_intervals < 0 THEN 'num_intervals' END,
                      CASE WHEN len(list_filter(string_split(decision_types, ','), lambda x: x <> '')) = 0
                           THEN 'decision_types' END,
                      CASE WHEN aging_seconds <= 0 THEN 'aging_seconds' END], lambda x: x IS NOT NULL) AS problems
  FROM analysis_specs)
SELECT spec_id, len(problems) = 0 AS valid, problems FROM p"""
