-- feature_vectors: DuckDB statement of the result, over tables registered as views.
WITH raw AS (
  SELECT "partition", "offset", "timestamp", value, try(decode(value)) AS v FROM report_messages
),
parsed AS (
  SELECT *, CASE WHEN coalesce(json_valid(v), false) THEN json_type(v) = 'OBJECT' ELSE false END AS is_obj
  FROM raw
),
decoded AS (
  SELECT "partition", "offset", "timestamp", value, is_obj,
    CASE WHEN is_obj AND json_type(v, '$.ticker') = 'VARCHAR' THEN json_extract_string(v, '$.ticker') END AS ticker,
    CASE WHEN is_obj AND json_type(v, '$.year') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract(v, '$.year')::VARCHAR AS INTEGER) END AS year,
    CASE WHEN is_obj AND json_type(v, '$.report_date') = 'VARCHAR' THEN json_extract_string(v, '$.report_date') END AS report_date,
    CASE WHEN is_obj AND json_type(v, '$.total_revenue') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(v, '$.total_revenue')::DOUBLE END AS total_revenue,
    CASE WHEN is_obj AND json_type(v, '$.net_income') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(v, '$.net_income')::DOUBLE END AS net_income,
    CASE WHEN is_obj AND json_type(v, '$.current_assets') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(v, '$.current_assets')::DOUBLE END AS current_assets,
    CASE WHEN is_obj AND json_type(v, '$.current_liabilities') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(v, '$.current_liabilities')::DOUBLE END AS current_liabilities,
    CASE WHEN is_obj AND json_type(v, '$.total_assets') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(v, '$.total_assets')::DOUBLE END AS total_assets,
    CASE WHEN is_obj AND json_type(v, '$.total_liabilities') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(v, '$.total_liabilities')::DOUBLE END AS total_liabilities,
    CASE WHEN is_obj AND json_type(v, '$.stockholders_equity') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(v, '$.stockholders_equity')::DOUBLE END AS stockholders_equity,
    CASE WHEN is_obj AND json_type(v, '$.interest_expense') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(v, '$.interest_expense')::DOUBLE END AS interest_expense,
    CASE WHEN is_obj AND json_type(v, '$.ebit') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(v, '$.ebit')::DOUBLE END AS ebit,
    CASE WHEN is_obj AND json_type(v, '$.close_price') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(v, '$.close_price')::DOUBLE END AS close_price,
    CASE WHEN is_obj AND json_type(v, '$.retained_earnings') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(v, '$.retained_earnings')::DOUBLE END AS retained_earnings,
    CASE WHEN is_obj AND json_type(v, '$.market_cap') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(v, '$.market_cap')::DOUBLE END AS market_cap
  FROM parsed
),
keyed AS (
  SELECT * FROM decoded WHERE ticker IS NOT NULL AND year IS NOT NULL
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, year
                                 ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM keyed
  ) WHERE rn = 1
),
filled AS (
  SELECT ticker, year, report_date,
    CASE WHEN total_revenue IS NULL OR lower(CAST(total_revenue AS VARCHAR)) = 'nan' THEN 0.0 ELSE total_revenue END AS total_revenue,
    CASE WHEN net_income IS NULL OR lower(CAST(net_income AS VARCHAR)) = 'nan' THEN 0.0 ELSE net_income END AS net_income,
    CASE WHEN current_assets IS NULL OR lower(CAST(current_assets AS VARCHAR)) = 'nan' THEN 0.0 ELSE current_assets END AS current_assets,
    CASE WHEN current_liabilities IS NULL OR lower(CAST(current_liabilities AS VARCHAR)) = 'nan' THEN 0.0 ELSE current_liabilities END AS current_liabilities,
    CASE WHEN total_assets IS NULL OR lower(CAST(total_assets AS VARCHAR)) = 'nan' THEN 0.0 ELSE total_assets END AS total_assets,
    CASE WHEN total_liabilities IS NULL OR lower(CAST(total_liabilities AS VARCHAR)) = 'nan' THEN 0.0 ELSE total_liabilities END AS total_liabilities,
    CASE WHEN stockholders_equity IS NULL OR lower(CAST(stockholders_equity AS VARCHAR)) = 'nan' THEN 0.0 ELSE stockholders_equity END AS stockholders_equity,
    CASE WHEN interest_expense IS NULL OR lower(CAST(interest_expense AS VARCHAR)) = 'nan' THEN 0.0 ELSE interest_expense END AS interest_expense,
    CASE WHEN ebit IS NULL OR lower(CAST(ebit AS VARCHAR)) = 'nan' THEN 0.0 ELSE ebit END AS ebit,
    CASE WHEN close_price IS NULL OR lower(CAST(close_price AS VARCHAR)) = 'nan' THEN 0.0 ELSE close_price END AS close_price
  FROM latest
),
ratios AS (
  SELECT *,
    CASE WHEN current_liabilities <> 0 THEN current_assets / current_liabilities END AS current_ratio,
    CASE WHEN total_revenue <> 0 THEN net_income / total_revenue END AS net_profit_margin,
    CASE WHEN stockholders_equity <> 0 THEN net_income / stockholders_equity END AS roe,
    CASE WHEN total_assets <> 0 THEN net_income / total_assets END AS roa,
    CASE WHEN stockholders_equity <> 0 THEN total_liabilities / stockholders_equity END AS debt_to_equity,
    CASE WHEN total_assets <> 0 THEN total_liabilities / total_assets END AS debt_to_assets,
    lead(close_price) OVER (PARTITION BY ticker ORDER BY year) AS next_year_price,
    lead(year) OVER (PARTITION BY ticker ORDER BY year) AS next_year
  FROM filled
),
labelled AS (
  SELECT *, CASE WHEN next_year_price IS NOT NULL AND close_price <> 0
                 THEN (next_year_price - close_price) / close_price END AS yearly_return
  FROM ratios
),
labelled2 AS (
  SELECT *, CASE WHEN yearly_return > 0.05 THEN 1.0 ELSE 0.0 END::DOUBLE AS label FROM labelled
),
classified AS (
  SELECT *, CASE WHEN next_year IS NULL THEN 'no_next_report'
                 WHEN ticker IS NULL OR year IS NULL OR report_date IS NULL OR total_revenue IS NULL OR net_income IS NULL OR current_assets IS NULL OR current_liabilities IS NULL OR total_assets IS NULL OR total_liabilities IS NULL OR stockholders_equity IS NULL OR interest_expense IS NULL OR ebit IS NULL OR close_price IS NULL OR current_ratio IS NULL OR net_profit_margin IS NULL OR roe IS NULL OR roa IS NULL OR debt_to_equity IS NULL OR debt_to_assets IS NULL OR next_year_price IS NULL OR yearly_return IS NULL OR label IS NULL OR coalesce(lower(CAST(total_revenue AS VARCHAR)) = 'nan', false) OR coalesce(lower(CAST(net_income AS VARCHAR)) = 'nan', false) OR coalesce(lower(CAST(current_assets AS VARCHAR)) = 'nan', false) OR coalesce(lower(CAST(current_liabilities AS VARCHAR)) = 'nan', false) OR coalesce(lower(CAST(total_assets AS VARCHAR)) = 'nan', false) OR coalesce(lower(CAST(total_liabilities AS VARCHAR)) = 'nan', false) OR coalesce(lower(CAST(stockholders_equity AS VARCHAR)) = 'nan', false) OR coalesce(lower(CAST(interest_expense AS VARCHAR)) = 'nan', false) OR coalesce(lower(CAST(ebit AS VARCHAR)) = 'nan', false) OR coalesce(lower(CAST(close_price AS VARCHAR)) = 'nan', false) OR coalesce(lower(CAST(current_ratio AS VARCHAR)) = 'nan', false) OR coalesce(lower(CAST(net_profit_margin AS VARCHAR)) = 'nan', false) OR coalesce(lower(CAST(roe AS VARCHAR)) = 'nan', false) OR coalesce(lower(CAST(roa AS VARCHAR)) = 'nan', false) OR coalesce(lower(CAST(debt_to_equity AS VARCHAR)) = 'nan', false) OR coalesce(lower(CAST(debt_to_assets AS VARCHAR)) = 'nan', false) OR coalesce(lower(CAST(next_year_price AS VARCHAR)) = 'nan', false) OR coalesce(lower(CAST(yearly_return AS VARCHAR)) = 'nan', false) OR coalesce(lower(CAST(label AS VARCHAR)) = 'nan', false) THEN 'undefined_value' END AS reason
  FROM labelled2
),
training AS (
  SELECT ticker, year, report_date, total_revenue, net_income, current_assets, current_liabilities, total_assets, total_liabilities, stockholders_equity, interest_expense, ebit, close_price, current_ratio, net_profit_margin, roe, roa, debt_to_equity, debt_to_assets, next_year_price, yearly_return, label FROM classified WHERE reason IS NULL
)
SELECT ticker, year, label, [current_ratio, net_profit_margin, roe, roa, debt_to_equity, debt_to_assets] AS features FROM training
