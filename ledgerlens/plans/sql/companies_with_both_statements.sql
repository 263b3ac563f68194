-- companies_with_both_statements: DuckDB statement of the result, over tables registered as views.
WITH valid AS (
  SELECT ticker, statement, CAST(period_end AS DATE) AS pdate, line_item, value, filed_at
  FROM statement_lines
  WHERE statement IN ('income', 'balance')
    AND regexp_full_match(period_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_cast(period_end AS DATE) IS NOT NULL
),
cur_raw AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, statement, pdate, line_item ORDER BY filed_at DESC) AS rn
    FROM valid
  ) WHERE rn = 1
),
cur_trim AS (
  SELECT *, regexp_replace(value, '^\s+|\s+$', '', 'g') AS t FROM cur_raw
),
cur AS (
  SELECT ticker, statement, pdate AS period_end, line_item,
    CASE WHEN t = 'NaN' THEN 'NaN'::DOUBLE
         WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN t::DOUBLE END AS value,
    filed_at,
    CASE WHEN value IS NULL THEN false
         WHEN t = 'NaN' THEN false
         ELSE NOT regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') END AS bad
  FROM cur_trim
),
badp AS (
  SELECT DISTINCT ticker, period_end FROM cur WHERE bad AND line_item IN ('Total Revenue', 'Net Income', 'Interest Expense', 'EBIT', 'Current Assets', 'Current Liabilities', 'Total Assets', 'Total Liabilities Net Minority Interest', 'Stockholders Equity', 'Retained Earnings', 'Market Cap')
),
both_st AS (
  SELECT ticker FROM cur GROUP BY ticker
  HAVING bool_or(statement = 'income') AND bool_or(statement = 'balance')
),
periods AS (
  SELECT DISTINCT c.ticker, c.period_end FROM cur c
  WHERE c.statement = 'income'
    AND c.ticker IN (SELECT ticker FROM both_st)
    AND NOT EXISTS (SELECT 1 FROM badp b WHERE b.ticker = c.ticker AND b.period_end = c.period_end)
),
piv AS (
  SELECT ticker, statement, period_end,
    max(value) FILTER (WHERE line_item = 'Total Revenue') AS v_total_revenue,
    max(value) FILTER (WHERE line_item = 'Net Income') AS v_net_income,
    max(value) FILTER (WHERE line_item = 'Interest Expense') AS v_interest_expense,
    max(value) FILTER (WHERE line_item = 'EBIT') AS v_ebit,
    max(value) FILTER (WHERE line_item = 'Current Assets') AS v_current_assets,
    max(value) FILTER (WHERE line_item = 'Current Liabilities') AS v_current_liabilities,
    max(value) FILTER (WHERE line_item = 'Total Assets') AS v_total_assets,
    max(value) FILTER (WHERE line_item = 'Total Liabilities Net Minority Interest') AS v_total_liabilities,
    max(value) FILTER (WHERE line_item = 'Stockholders Equity') AS v_stockholders_equity,
    max(value) FILTER (WHERE line_item = 'Retained Earnings') AS v_retained_earnings,
    max(value) FILTER (WHERE line_item = 'Market Cap') AS v_market_cap
  FROM cur GROUP BY ticker, statement, period_end
)
SELECT ticker FROM both_st
