-- request grid: reference result in DuckDB SQL over the input tables.
WITH ents AS (
  SELECT DISTINCT run_id, per_page, upper(regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS entity FROM (SELECT run_id, per_page, unnest(requested_codes) AS raw FROM fetch_runs)
  WHERE raw IS NOT NULL AND upper(regexp_replace(raw, '^\s+|\s+$', '', 'g')) <> ''
),
inds AS (SELECT DISTINCT run_id, unnest(indicator_codes) AS indicator_code FROM fetch_runs)
SELECT e.run_id, e.entity, i.indicator_code,
  'https://api.example.invalid/v2/country/' || lower(e.entity) || '/indicator/' || i.indicator_code || '?format=json&per_page=' || CAST(e.per_page AS VARCHAR) || '&page=1' AS url
FROM ents e JOIN inds i USING (run_id)
