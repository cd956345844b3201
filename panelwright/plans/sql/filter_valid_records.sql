-- filter valid records: reference result in DuckDB SQL over the input tables.
SELECT obs_id, upper(regexp_replace(request_code, '^\s+|\s+$', '', 'g')) AS entity FROM observations WHERE record_code = upper(regexp_replace(request_code, '^\s+|\s+$', '', 'g')) AND date_text IS NOT NULL
