-- bad_messages: DuckDB statement of the result, over tables registered as views.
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
)
SELECT "partition", "offset", "timestamp",
  CASE WHEN NOT is_obj THEN 'unparsable' WHEN ticker IS NULL THEN 'no_ticker' ELSE 'no_year' END AS reason,
  value
FROM decoded WHERE NOT is_obj OR ticker IS NULL OR year IS NULL
