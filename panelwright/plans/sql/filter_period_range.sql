-- filter period range: reference result in DuckDB SQL over the input tables.
SELECT row_id, entity_code, period, inflation, gdp_growth FROM wide_panel WHERE period >= 1991
