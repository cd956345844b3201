-- bulk run summary: reference result in DuckDB SQL over the input tables.
WITH base AS (
  SELECT obs_id, run_id, indicator_code, record_code, upper(regexp_replace(request_code, '^\s+|\s+$', '', 'g')) AS entity, CASE WHEN regexp_full_match(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(date_text, '^\s+|\s+$', '', 'g') AS INTEGER) END AS period,
         loaded_at > fetched_at + INTERVAL 24 HOUR AS late FROM observations
),
t AS (
  SELECT *, CASE WHEN record_code IS NULL OR record_code <> entity THEN 'code_mismatch' WHEN period IS NULL THEN 'bad_period' END AS pre FROM base
),
r AS (
  SELECT *, CASE WHEN pre IS NULL THEN row_number() OVER (PARTITION BY pre IS NULL, run_id, entity, indicator_code, period ORDER BY obs_id) END AS rn FROM t
),
s AS (
  SELECT run_id, count(*) AS n_rows, count(*) FILTER (WHERE pre IS NULL AND rn = 1) AS n_counted,
    count(*) FILTER (WHERE pre = 'code_mismatch') AS n_code_mismatch, count(*) FILTER (WHERE pre = 'bad_period') AS n_bad_period,
    count(*) FILTER (WHERE pre IS NULL AND rn > 1) AS n_duplicate, count(*) FILTER (WHERE late) AS n_late
  FROM r GROUP BY run_id
)
SELECT f.run_id, f.finished_at IS NULL AS stopped,
  CAST(coalesce(n_rows, 0) AS BIGINT) AS n_rows, CAST(coalesce(n_counted, 0) AS BIGINT) AS n_counted,
  CAST(coalesce(n_code_mismatch, 0) AS BIGINT) AS n_code_mismatch, CAST(coalesce(n_bad_period, 0) AS BIGINT) AS n_bad_period,
  CAST(coalesce(n_duplicate, 0) AS BIGINT) AS n_duplicate, CAST(coalesce(n_late, 0) AS BIGINT) AS n_late
FROM fetch_runs f LEFT JOIN s USING (run_id) WHERE f.mode = 'bulk'
