-- csv scan: reference result in DuckDB SQL over the input tables.
SELECT row_id, entity_code, period, CASE WHEN isnan(inflation) THEN NULL ELSE inflation END AS inflation, CASE WHEN isnan(gdp_growth) THEN NULL ELSE gdp_growth END AS gdp_growth, delivered_at FROM wide_panel
