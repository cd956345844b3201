-- filter entities: reference result in DuckDB SQL over the input tables.
SELECT row_id, entity_code, period, inflation, gdp_growth FROM wide_panel WHERE entity_code IN (
  SELECT upper(regexp_replace(raw, '^\s+|\s+$', '', 'g')) FROM (SELECT unnest(requested_codes) AS raw FROM fetch_runs) WHERE raw IS NOT NULL AND upper(regexp_replace(raw, '^\s+|\s+$', '', 'g')) <> '')
