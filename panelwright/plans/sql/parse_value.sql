-- parse value: reference result in DuckDB SQL over the input tables.
SELECT obs_id, CASE WHEN regexp_full_match(regexp_replace(value_text, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(value_text, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(value_text, '^\s+|\s+$', '', 'g')), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(lower(regexp_replace(value_text, '^\s+|\s+$', '', 'g')), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END AS value FROM observations
