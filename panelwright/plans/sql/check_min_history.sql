-- check min history: reference result in DuckDB SQL over the input tables.
WITH panel AS (
  SELECT entity_code AS entity, period, CASE WHEN isnan(inflation) THEN NULL ELSE inflation END AS inflation, CASE WHEN isnan(gdp_growth) THEN NULL ELSE gdp_growth END AS gdp_growth FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_code, period ORDER BY row_id) AS rn FROM wide_panel
  ) WHERE rn = 1
),
cut AS (SELECT * FROM panel WHERE period >= 1991),
ff AS (
  SELECT entity, period,
    last_value(inflation IGNORE NULLS) OVER (PARTITION BY entity ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS inflation,
    last_value(gdp_growth IGNORE NULLS) OVER (PARTITION BY entity ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gdp_growth
  FROM cut
),
clean AS (
  SELECT entity, period,
    coalesce(inflation, last_value(inflation IGNORE NULLS) OVER (PARTITION BY entity ORDER BY period DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS inflation,
    coalesce(gdp_growth, last_value(gdp_growth IGNORE NULLS) OVER (PARTITION BY entity ORDER BY period DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS gdp_growth
  FROM ff
),
lagged AS (
  SELECT entity, period, inflation, gdp_growth,
    lag(inflation, 1) OVER w AS inflation_lag1, lag(gdp_growth, 1) OVER w AS gdp_growth_lag1,
    lag(inflation, 2) OVER w AS inflation_lag2, lag(gdp_growth, 2) OVER w AS gdp_growth_lag2,
    lag(inflation, 3) OVER w AS inflation_lag3, lag(gdp_growth, 3) OVER w AS gdp_growth_lag3,
    inflation - lag(inflation, 1) OVER w AS dinflation, gdp_growth - lag(gdp_growth, 1) OVER w AS dgdp
  FROM clean WINDOW w AS (PARTITION BY entity ORDER BY period)
),
feats AS (
  SELECT * FROM lagged WHERE inflation IS NOT NULL AND gdp_growth IS NOT NULL
    AND inflation_lag1 IS NOT NULL AND gdp_growth_lag1 IS NOT NULL AND inflation_lag2 IS NOT NULL
    AND gdp_growth_lag2 IS NOT NULL AND inflation_lag3 IS NOT NULL AND gdp_growth_lag3 IS NOT NULL
    AND dinflation IS NOT NULL AND dgdp IS NOT NULL
    AND NOT isnan(inflation) AND NOT isnan(gdp_growth) AND NOT isnan(inflation_lag1) AND NOT isnan(gdp_growth_lag1)
    AND NOT isnan(inflation_lag2) AND NOT isnan(gdp_growth_lag2) AND NOT isnan(inflation_lag3) AND NOT isnan(gdp_growth_lag3)
    AND NOT isnan(dinflation) AND NOT isnan(dgdp)
),
ents AS (SELECT DISTINCT entity_code AS entity FROM wide_panel),
cnt AS (SELECT entity, count(*) AS n FROM feats GROUP BY entity),
s AS (
  SELECT e.entity, CAST(coalesce(c.n, 0) AS INTEGER) AS n_rows,
         CAST(floor(CAST(coalesce(c.n, 0) AS DOUBLE) * (CAST(1.0 AS DOUBLE) - CAST(0.15 AS DOUBLE))) AS INTEGER) AS n_train
  FROM ents e LEFT JOIN cnt c USING (entity)
)
SELECT entity, n_rows, n_train,
  CASE WHEN n_rows = 0 THEN 'no_rows' WHEN n_train <= 1 THEN 'too_short_split' WHEN n_train < 6 THEN 'too_short_folds' ELSE 'ok' END AS status
FROM s
