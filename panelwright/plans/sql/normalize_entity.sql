-- normalize entity: reference result in DuckDB SQL over the input tables.
SELECT run_id, CAST(pos - 1 AS INTEGER) AS pos, raw, upper(regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS key_code, lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS request_code
FROM (SELECT run_id, unnest(requested_codes) AS raw, unnest(range(1, len(requested_codes) + 1)) AS pos FROM fetch_runs)
