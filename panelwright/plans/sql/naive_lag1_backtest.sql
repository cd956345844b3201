-- naive lag1 backtest: reference result in DuckDB SQL over the input tables.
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
pos AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY entity ORDER BY period) - 1 AS INTEGER) AS pos,
         count(*) OVER (PARTITION BY entity) AS n
  FROM feats
),
splits AS (
  SELECT *, CAST(floor(CAST(n AS DOUBLE) * (CAST(1.0 AS DOUBLE) - CAST(0.15 AS DOUBLE))) AS INTEGER) AS cutoff FROM pos
),
split_rows AS (
  SELECT *, CASE WHEN pos < cutoff THEN 'train' ELSE 'test' END AS split FROM splits WHERE cutoff >= 2
),
folds AS (
  SELECT s.*, f.fold, cutoff - (5 - f.fold) * (cutoff // 6) AS fold_start, cutoff // 6 AS size
  FROM split_rows s, (SELECT unnest(range(0, 5)) AS fold) f
  WHERE s.split = 'train' AND s.cutoff >= 6
),
fold_rows AS (
  SELECT entity, fold, period, CASE WHEN pos < fold_start THEN 'train' ELSE 'test' END AS role,
         gdp_growth AS actual, gdp_growth_lag1 AS prediction
  FROM folds WHERE pos < fold_start + size
),
naive_cv AS (
  SELECT entity, fold,
    CAST(count(*) FILTER (WHERE role = 'train') AS INTEGER) AS n_train,
    CAST(count(*) FILTER (WHERE role = 'test') AS INTEGER) AS n_test,
    sqrt(avg(power(actual - prediction, 2)) FILTER (WHERE role = 'test')) AS rmse,
    -sqrt(avg(power(actual - prediction, 2)) FILTER (WHERE role = 'test')) AS score
  FROM fold_rows GROUP BY entity, fold
),
counts AS (SELECT entity, CAST(min(cutoff) AS INTEGER) AS n_train, CAST(min(n) - min(cutoff) AS INTEGER) AS n_test FROM split_rows GROUP BY entity),
cv AS (SELECT entity, avg(score) AS cv_mean, stddev_pop(score) AS cv_std FROM naive_cv GROUP BY entity),
test AS (
  SELECT entity, sqrt(avg(power(gdp_growth - gdp_growth_lag1, 2))) AS rmse_test,
    CASE WHEN count(*) < 2 THEN NULL
         WHEN var_pop(gdp_growth) * count(*) = 0 THEN CASE WHEN sum(power(gdp_growth - gdp_growth_lag1, 2)) = 0 THEN 1.0 ELSE 0.0 END
         ELSE 1.0 - sum(power(gdp_growth - gdp_growth_lag1, 2)) / (var_pop(gdp_growth) * count(*)) END AS r2_test
  FROM split_rows WHERE split = 'test' GROUP BY entity
),
backtest AS (
  SELECT c.entity, c.n_train, c.n_test, cv.cv_mean, cv.cv_std, t.rmse_test, t.r2_test
  FROM counts c LEFT JOIN cv USING (entity) LEFT JOIN test t USING (entity)
)
SELECT entity, n_train, n_test, cv_mean, cv_std, rmse_test, r2_test FROM backtest
