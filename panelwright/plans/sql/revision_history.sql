-- revision history: reference result in DuckDB SQL over the input tables.
WITH cands AS (
  SELECT obs_id, run_id, upper(regexp_replace(request_code, '^\s+|\s+$', '', 'g')) AS entity, indicator_code, CASE WHEN regexp_full_match(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(date_text, '^\s+|\s+$', '', 'g') AS INTEGER) END AS period, CASE WHEN regexp_full_match(regexp_replace(value_text, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(value_text, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(value_text, '^\s+|\s+$', '', 'g')), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(lower(regexp_replace(value_text, '^\s+|\s+$', '', 'g')), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END AS value
  FROM observations
  WHERE record_code = upper(regexp_replace(request_code, '^\s+|\s+$', '', 'g')) AND date_text IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(date_text, '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NOT NULL
),
first AS (
  SELECT run_id, entity, indicator_code, period, value, obs_id FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, entity, indicator_code, period ORDER BY obs_id) AS rn FROM cands
  ) WHERE rn = 1
),
j AS (
  SELECT f.*, r.started_at,
    lag(f.value) OVER (PARTITION BY f.entity, f.indicator_code, f.period ORDER BY r.started_at, f.run_id) AS prev,
    row_number() OVER (PARTITION BY f.entity, f.indicator_code, f.period ORDER BY r.started_at, f.run_id) AS rn_asc,
    row_number() OVER (PARTITION BY f.entity, f.indicator_code, f.period ORDER BY r.started_at DESC, f.run_id DESC) AS rn_desc
  FROM first f JOIN fetch_runs r USING (run_id)
)
SELECT entity, indicator_code, period, CAST(count(*) AS INTEGER) AS n_runs, CAST(count(DISTINCT value) AS INTEGER) AS n_values,
  max(CASE WHEN rn_asc = 1 THEN value END) AS first_value, max(CASE WHEN rn_desc = 1 THEN value END) AS last_value,
  max(abs(value - prev)) AS max_revision
FROM j GROUP BY entity, indicator_code, period HAVING count(*) >= 2
