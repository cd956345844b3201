-- constant run flags: reference result in DuckDB SQL over the input tables.
WITH panel AS (
  SELECT entity_code AS entity, period, CASE WHEN isnan(inflation) THEN NULL ELSE inflation END AS inflation, CASE WHEN isnan(gdp_growth) THEN NULL ELSE gdp_growth END AS gdp_growth FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_code, period ORDER BY row_id) AS rn FROM wide_panel
  ) WHERE rn = 1
),
known AS (
  SELECT entity, 'inflation' AS indicator, period, inflation AS value FROM panel WHERE inflation IS NOT NULL
  UNION ALL SELECT entity, 'gdp_growth', period, gdp_growth FROM panel WHERE gdp_growth IS NOT NULL
),
f AS (SELECT *, first_value(value) OVER (PARTITION BY entity, indicator ORDER BY period) AS fv FROM known),
m AS (
  SELECT *, max(CASE WHEN value <> fv THEN 1 ELSE 0 END) OVER (PARTITION BY entity, indicator ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS broken
  FROM f
)
SELECT entity, indicator, min(period) AS run_start, max(period) AS run_end, CAST(count(*) AS INTEGER) AS length, min(fv) AS value
FROM m WHERE broken = 0 GROUP BY entity, indicator HAVING count(*) >= 5
