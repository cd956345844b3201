-- forecaster skill vs persistence: reference result in DuckDB SQL over the input tables.
WITH panel AS (
  SELECT entity_code AS entity, period, CASE WHEN isnan(inflation) THEN NULL ELSE inflation END AS inflation, CASE WHEN isnan(gdp_growth) THEN NULL ELSE gdp_growth END AS gdp_growth FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_code, period ORDER BY row_id) AS rn FROM wide_panel
  ) WHERE rn = 1
),
actuals AS (
  SELECT entity AS entity_code, period AS target_period, 'inflation' AS indicator, inflation AS actual FROM panel WHERE inflation IS NOT NULL
  UNION ALL
  SELECT entity, period, 'gdp_growth', gdp_growth FROM panel WHERE gdp_growth IS NOT NULL
),
latest AS (
  SELECT forecaster, entity_code, indicator, target_period, forecast_id, issued_at, value FROM (
    SELECT *, row_number() OVER (PARTITION BY forecaster, entity_code, indicator, target_period ORDER BY issued_at DESC, forecast_id ASC) AS rn
    FROM forecasts WHERE value IS NOT NULL AND NOT isnan(value)
  ) WHERE rn = 1
),
pairs AS (
  SELECT l.forecaster, l.entity_code, l.indicator, l.target_period, a.actual, l.value AS predicted, l.value - a.actual AS error
  FROM latest l JOIN actuals a USING (entity_code, indicator, target_period)
),
g AS (
  SELECT p.*, q.gdp_growth AS naive FROM pairs p JOIN panel q ON q.entity = p.entity_code AND q.period = p.target_period - 1
  WHERE p.indicator = 'gdp_growth' AND q.gdp_growth IS NOT NULL
),
a AS (SELECT forecaster, count(*) AS n, sqrt(avg(power(predicted - actual, 2))) AS rmse, sqrt(avg(power(naive - actual, 2))) AS rmse_naive FROM g GROUP BY forecaster)
SELECT forecaster, CAST(n AS BIGINT) AS n, rmse, rmse_naive, CASE WHEN rmse_naive <> 0 THEN 1.0 - rmse / rmse_naive END AS skill FROM a
