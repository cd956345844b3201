-- align indicators: reference result in DuckDB SQL over the input tables.
WITH cands AS (
  SELECT obs_id, run_id, upper(regexp_replace(request_code, '^\s+|\s+$', '', 'g')) AS entity, indicator_code, CASE WHEN regexp_full_match(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(date_text, '^\s+|\s+$', '', 'g') AS INTEGER) END AS period, CASE WHEN regexp_full_match(regexp_replace(value_text, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(value_text, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(value_text, '^\s+|\s+$', '', 'g')), '[+-]?(inf|infinity)') THEN CASE WHEN starts_with(lower(regexp_replace(value_text, '^\s+|\s+$', '', 'g')), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END AS value
  FROM observations
  WHERE record_code = upper(regexp_replace(request_code, '^\s+|\s+$', '', 'g')) AND date_text IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(date_text, '^\s+|\s+$', '', 'g') AS INTEGER) END) IS NOT NULL
),
first AS (
  SELECT run_id, entity, indicator_code, period, value, obs_id FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, entity, indicator_code, period ORDER BY obs_id) AS rn FROM cands
  ) WHERE rn = 1
),
named AS (SELECT f.*, k.alias FROM first f JOIN indicator_catalog k ON k.indicator_code = f.indicator_code AND k.alias IS NOT NULL)
SELECT run_id, entity, period,
  max(value) FILTER (WHERE alias = 'inflation') AS inflation,
  max(value) FILTER (WHERE alias = 'gdp_growth') AS gdp_growth,
  max(value) FILTER (WHERE alias = 'unemployment') AS unemployment,
  max(value) FILTER (WHERE alias = 'producer_prices') AS producer_prices,
  max(value) FILTER (WHERE alias = 'current_account') AS current_account,
  max(value) FILTER (WHERE alias = 'fiscal_balance') AS fiscal_balance,
  max(value) FILTER (WHERE alias = 'gross_debt') AS gross_debt,
  max(value) FILTER (WHERE alias = 'broad_money') AS broad_money,
  max(value) FILTER (WHERE alias = 'policy_rate') AS policy_rate,
  max(value) FILTER (WHERE alias = 'export_growth') AS export_growth,
  max(value) FILTER (WHERE alias = 'import_growth') AS import_growth,
  max(value) FILTER (WHERE alias = 'population_growth') AS population_growth,
  max(value) FILTER (WHERE alias = 'investment_share') AS investment_share,
  max(value) FILTER (WHERE alias = 'consumption_growth') AS consumption_growth,
  max(value) FILTER (WHERE alias = 'real_exchange_rate') AS real_exchange_rate,
  max(value) FILTER (WHERE alias = 'food_prices') AS food_prices,
  max(value) FILTER (WHERE alias = 'participation') AS participation,
  max(value) FILTER (WHERE alias = 'savings_share') AS savings_share,
  max(value) FILTER (WHERE alias = 'reserves_months') AS reserves_months,
  max(value) FILTER (WHERE alias = 'credit_growth') AS credit_growth
FROM named GROUP BY run_id, entity, period
