-- latest forecast per target: reference result in DuckDB SQL over the input tables.
WITH latest AS (
  SELECT forecaster, entity_code, indicator, target_period, forecast_id, issued_at, value FROM (
    SELECT *, row_number() OVER (PARTITION BY forecaster, entity_code, indicator, target_period ORDER BY issued_at DESC, forecast_id ASC) AS rn
    FROM forecasts WHERE value IS NOT NULL AND NOT isnan(value)
  ) WHERE rn = 1
)
SELECT * FROM latest
