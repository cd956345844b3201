-- stream landing counts: reference result in DuckDB SQL over the input tables.
SELECT run_id, date_trunc('hour', fetched_at) AS hour, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE loaded_at > fetched_at + INTERVAL 24 HOUR) AS BIGINT) AS n_late
FROM observations GROUP BY run_id, date_trunc('hour', fetched_at)
