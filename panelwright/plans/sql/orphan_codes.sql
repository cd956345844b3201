-- orphan codes: reference result in DuckDB SQL over the input tables.
WITH codes AS (
  SELECT 'observations' AS source, upper(regexp_replace(request_code, '^\s+|\s+$', '', 'g')) AS code FROM observations
  UNION ALL SELECT 'wide_panel', entity_code FROM wide_panel
  UNION ALL SELECT 'forecasts', entity_code FROM forecasts
)
SELECT source, code, CAST(count(*) AS BIGINT) AS n_rows FROM codes
WHERE code IS NOT NULL AND code NOT IN (SELECT entity_code FROM geo_entities WHERE entity_code IS NOT NULL)
GROUP BY source, code
