-- drop incomplete: reference result in DuckDB SQL over the input tables.
SELECT row_id, entity_code, period, inflation, gdp_growth FROM wide_panel WHERE inflation IS NOT NULL AND gdp_growth IS NOT NULL AND NOT isnan(inflation) AND NOT isnan(gdp_growth)
