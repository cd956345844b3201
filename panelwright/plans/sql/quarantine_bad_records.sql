-- quarantine bad records: reference result in DuckDB SQL over the input tables.
WITH base AS (
  SELECT obs_id, run_id, indicator_code, record_code, date_text, value_text, upper(regexp_replace(request_code, '^\s+|\s+$', '', 'g')) AS entity, CASE WHEN regexp_full_match(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(date_text, '^\s+|\s+$', '', 'g') AS INTEGER) END AS period FROM observations
),
tagged AS (
  SELECT *, CASE WHEN record_code IS NULL OR record_code <> entity THEN 'code_mismatch'
                 WHEN period IS NULL THEN 'bad_period' END AS pre FROM base
),
ranked AS (
  SELECT *, CASE WHEN pre IS NULL THEN row_number() OVER (PARTITION BY pre IS NULL, run_id, entity, indicator_code, period ORDER BY obs_id) END AS rn FROM tagged
)
SELECT obs_id, run_id, reason FROM (
  SELECT obs_id, run_id, coalesce(pre, CASE WHEN rn > 1 THEN 'duplicate' END,
    CASE WHEN value_text IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(value_text, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(value_text, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(value_text, '^\s+|\s+$', '', 'g')), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(lower(regexp_replace(value_text, '^\s+|\s+$', '', 'g')), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END) IS NULL
          AND NOT regexp_full_match(regexp_replace(value_text, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'bad_value' END) AS reason
  FROM ranked
) WHERE reason IS NOT NULL
