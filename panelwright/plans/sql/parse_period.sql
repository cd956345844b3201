-- parse period: reference result in DuckDB SQL over the input tables.
SELECT obs_id, CASE WHEN regexp_full_match(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(date_text, '^\s+|\s+$', '', 'g') AS INTEGER) END AS period FROM observations WHERE (CASE WHEN regexp_full_match(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(date_text, '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NOT NULL
