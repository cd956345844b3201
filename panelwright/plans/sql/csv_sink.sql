-- csv sink: reference result in DuckDB SQL over the input tables.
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
),
cut AS (SELECT * FROM bulk_panel WHERE period >= 1991),
ff AS (
  SELECT run_id, entity, period,
    last_value(inflation IGNORE NULLS) OVER (PARTITION BY run_id, entity ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS inflation,
    last_value(gdp_growth IGNORE NULLS) OVER (PARTITION BY run_id, entity ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gdp_growth
  FROM cut
),
clean AS (
  SELECT run_id, entity, period,
    coalesce(inflation, last_value(inflation IGNORE NULLS) OVER (PARTITION BY run_id, entity ORDER BY period DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS inflation,
    coalesce(gdp_growth, last_value(gdp_growth IGNORE NULLS) OVER (PARTITION BY run_id, entity ORDER BY period DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS gdp_growth
  FROM ff
),
lagged AS (
  SELECT run_id, entity, period, inflation, gdp_growth,
    lag(inflation, 1) OVER w AS inflation_lag1, lag(gdp_growth, 1) OVER w AS gdp_growth_lag1,
    lag(inflation, 2) OVER w AS inflation_lag2, lag(gdp_growth, 2) OVER w AS gdp_growth_lag2,
    lag(inflation, 3) OVER w AS inflation_lag3, lag(gdp_growth, 3) OVER w AS gdp_growth_lag3,
    inflation - lag(inflation, 1) OVER w AS dinflation, gdp_growth - lag(gdp_growth, 1) OVER w AS dgdp
  FROM clean WINDOW w AS (PARTITION BY run_id, entity ORDER BY period)
),
feats AS (
  SELECT * FROM lagged WHERE inflation IS NOT NULL AND gdp_growth IS NOT NULL
    AND inflation_lag1 IS NOT NULL AND gdp_growth_lag1 IS NOT NULL AND inflation_lag2 IS NOT NULL
    AND gdp_growth_lag2 IS NOT NULL AND inflation_lag3 IS NOT NULL AND gdp_growth_lag3 IS NOT NULL
    AND dinflation IS NOT NULL AND dgdp IS NOT NULL
    AND NOT isnan(inflation) AND NOT isnan(gdp_growth) AND NOT isnan(inflation_lag1) AND NOT isnan(gdp_growth_lag1)
    AND NOT isnan(inflation_lag2) AND NOT isnan(gdp_growth_lag2) AND NOT isnan(inflation_lag3) AND NOT isnan(gdp_growth_lag3)
    AND NOT isnan(dinflation) AND NOT isnan(dgdp)
)
SELECT run_id, entity, period, inflation, gdp_growth, inflation_lag1, gdp_growth_lag1, inflation_lag2, gdp_growth_lag2, inflation_lag3, gdp_growth_lag3, dinflation, dgdp FROM feats
