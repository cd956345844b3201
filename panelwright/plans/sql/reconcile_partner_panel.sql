-- reconcile partner panel: reference result in DuckDB SQL over the input tables.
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
current AS (SELECT entity, indicator_code, period, value, run_id FROM ranked WHERE rk = 1),
panel AS (
  SELECT entity_code AS entity, period, CASE WHEN isnan(inflation) THEN NULL ELSE inflation END AS inflation, CASE WHEN isnan(gdp_growth) THEN NULL ELSE gdp_growth END AS gdp_growth FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_code, period ORDER BY row_id) AS rn FROM wide_panel
  ) WHERE rn = 1
),
source AS (
  SELECT entity, CASE indicator_code WHEN 'PRC.CONS.YOY' THEN 'inflation' ELSE 'gdp_growth' END AS indicator, period, value AS source_value
  FROM current WHERE indicator_code IN ('PRC.CONS.YOY', 'OUT.REAL.GRW') AND value IS NOT NULL
),
partner AS (
  SELECT entity, 'inflation' AS indicator, period, inflation AS partner_value FROM panel WHERE inflation IS NOT NULL
  UNION ALL SELECT entity, 'gdp_growth', period, gdp_growth FROM panel WHERE gdp_growth IS NOT NULL
)
SELECT entity, indicator, period, source_value, partner_value,
  CASE WHEN partner_value IS NULL THEN 'source_only' WHEN source_value IS NULL THEN 'partner_only'
    WHEN source_value = partner_value THEN 'equal' ELSE 'different' END AS status,
  CASE WHEN isfinite(partner_value) AND isfinite(source_value) THEN partner_value - source_value END AS difference
FROM source FULL JOIN partner USING (entity, indicator, period)
