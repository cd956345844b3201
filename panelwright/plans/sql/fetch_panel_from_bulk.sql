-- fetch panel from bulk: reference result in DuckDB SQL over the input tables.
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
bulk_panel AS (
  SELECT run_id, entity, period,
         max(value) FILTER (WHERE indicator_code = 'PRC.CONS.YOY') AS inflation,
         max(value) FILTER (WHERE indicator_code = 'OUT.REAL.GRW') AS gdp_growth
  FROM first WHERE indicator_code IN ('PRC.CONS.YOY', 'OUT.REAL.GRW')
  GROUP BY run_id, entity, period
)
SELECT run_id, entity, period, inflation, gdp_growth FROM bulk_panel
