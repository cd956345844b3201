-- gap runs: reference result in DuckDB SQL over the input tables.
WITH panel AS (
  SELECT entity_code AS entity, period, CASE WHEN isnan(inflation) THEN NULL ELSE inflation END AS inflation, CASE WHEN isnan(gdp_growth) THEN NULL ELSE gdp_growth END AS gdp_growth FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_code, period ORDER BY row_id) AS rn FROM wide_panel
  ) WHERE rn = 1
),
known AS (
  SELECT entity, 'inflation' AS indicator, period, inflation AS value FROM panel WHERE inflation IS NOT NULL
  UNION ALL SELECT entity, 'gdp_growth', period, gdp_growth FROM panel WHERE gdp_growth IS NOT NULL
),
prev AS (SELECT *, lag(period) OVER (PARTITION BY entity, indicator ORDER BY period) AS p FROM known)
SELECT entity, indicator, CAST(p + 1 AS INTEGER) AS gap_start, CAST(period - 1 AS INTEGER) AS gap_end, CAST(period - p - 1 AS INTEGER) AS length
FROM prev WHERE period - p > 1
