-- coverage matrix: reference result in DuckDB SQL over the input tables.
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
ranked AS (
  SELECT f.*, r.started_at,
    row_number() OVER (PARTITION BY f.entity, f.indicator_code, f.period
      ORDER BY (r.started_at IS NOT NULL) DESC, r.started_at DESC, f.run_id DESC) AS rk
  FROM first f LEFT JOIN fetch_runs r USING (run_id)
),
current AS (SELECT entity, indicator_code, period, value, run_id FROM ranked WHERE rk = 1)
SELECT entity, indicator_code, CAST(count(*) AS INTEGER) AS n_periods, CAST(count(value) AS INTEGER) AS n_values,
  min(period) FILTER (WHERE value IS NOT NULL) AS first_value_period, max(period) FILTER (WHERE value IS NOT NULL) AS last_value_period,
  CAST(coalesce(max(period) FILTER (WHERE value IS NOT NULL) - min(period) FILTER (WHERE value IS NOT NULL) + 1 - count(value), 0) AS INTEGER) AS n_missing_inside
FROM current GROUP BY entity, indicator_code
