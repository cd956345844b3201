-- backward fill: reference result in DuckDB SQL over the input tables.
WITH panel AS (
  SELECT entity_code AS entity, period, CASE WHEN isnan(inflation) THEN NULL ELSE inflation END AS inflation, CASE WHEN isnan(gdp_growth) THEN NULL ELSE gdp_growth END AS gdp_growth FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_code, period ORDER BY row_id) AS rn FROM wide_panel
  ) WHERE rn = 1
)
SELECT entity, period,
  first_value(inflation IGNORE NULLS) OVER (PARTITION BY entity ORDER BY period ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS inflation,
  first_value(gdp_growth IGNORE NULLS) OVER (PARTITION BY entity ORDER BY period ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS gdp_growth
FROM panel
