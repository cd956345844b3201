-- Members of every aggregate through all levels of the register, and the
-- mean and median of their clean values by year.
WITH RECURSIVE above AS (
  SELECT entity_code AS entity, parent_code AS aggregate
  FROM geo_entities WHERE parent_code IS NOT NULL AND entity_code IS NOT NULL
  UNION
  SELECT a.entity, g.parent_code
  FROM above a JOIN geo_entities g ON g.entity_code = a.aggregate
  WHERE g.parent_code IS NOT NULL
),
members AS (
  SELECT DISTINCT a.entity, a.aggregate
  FROM above a JOIN geo_entities g ON g.entity_code = a.entity AND NOT g.is_aggregate
  WHERE a.entity <> a.aggregate
),
firsts AS (
  SELECT entity_code AS entity, period,
         CASE WHEN isnan(inflation) THEN NULL ELSE inflation END AS inflation,
         CASE WHEN isnan(gdp_growth) THEN NULL ELSE gdp_growth END AS gdp_growth
  FROM (SELECT *, row_number() OVER (PARTITION BY entity_code, period ORDER BY row_id) AS rn FROM wide_panel)
  WHERE rn = 1 AND period >= 1991
),
filled AS (
  SELECT entity, period,
         coalesce(last_value(inflation IGNORE NULLS) OVER past, first_value(inflation IGNORE NULLS) OVER ahead) AS inflation,
         coalesce(last_value(gdp_growth IGNORE NULLS) OVER past, first_value(gdp_growth IGNORE NULLS) OVER ahead) AS gdp_growth
  FROM firsts
  WINDOW past AS (PARTITION BY entity ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         ahead AS (PARTITION BY entity ORDER BY period ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
finite AS (
  SELECT entity, period,
         CASE WHEN isinf(inflation) THEN NULL ELSE inflation END AS inflation,
         CASE WHEN isinf(gdp_growth) THEN NULL ELSE gdp_growth END AS gdp_growth
  FROM filled
)
SELECT m.aggregate, f.period, count(*) AS n_entities,
       avg(f.inflation) AS mean_inflation, median(f.inflation) AS median_inflation,
       avg(f.gdp_growth) AS mean_gdp_growth, median(f.gdp_growth) AS median_gdp_growth
FROM finite f JOIN members m USING (entity)
GROUP BY m.aggregate, f.period
