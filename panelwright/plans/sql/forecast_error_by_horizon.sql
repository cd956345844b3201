-- forecast error by horizon: reference result in DuckDB SQL over the input tables.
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
issues AS (
  SELECT DISTINCT forecaster, entity_code, indicator, target_period, issued_at, value FROM forecasts WHERE value IS NOT NULL AND NOT isnan(value)
)
SELECT forecaster, indicator, CAST(target_period - year(issued_at) AS INTEGER) AS horizon, CAST(count(*) AS BIGINT) AS n,
  sqrt(avg(power(value - actual, 2))) AS rmse, avg(value - actual) AS bias
FROM issues JOIN actuals USING (entity_code, indicator, target_period)
GROUP BY forecaster, indicator, horizon
