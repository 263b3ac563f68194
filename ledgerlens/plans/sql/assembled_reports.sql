-- assembled_reports: DuckDB statement of the result, over tables registered as views.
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
),
joined AS (
  SELECT p.ticker, p.period_end, CAST(year(p.period_end) AS INTEGER) AS year,
  strftime(p.period_end, '%Y-%m-%d') AS report_date,
  coalesce(i.v_total_revenue, 0.0) AS total_revenue,
  coalesce(i.v_net_income, 0.0) AS net_income,
  coalesce(b.v_current_assets, 0.0) AS current_assets,
  coalesce(b.v_current_liabilities, 0.0) AS current_liabilities,
  coalesce(b.v_total_assets, 0.0) AS total_assets,
  coalesce(b.v_total_liabilities, 0.0) AS total_liabilities,
  coalesce(b.v_stockholders_equity, 0.0) AS stockholders_equity,
  coalesce(i.v_interest_expense, 0.0) AS interest_expense,
  coalesce(i.v_ebit, 0.0) AS ebit,
  b.v_retained_earnings AS retained_earnings,
  b.v_market_cap AS market_cap
  FROM periods p
  LEFT JOIN piv i ON i.ticker = p.ticker AND i.period_end = p.period_end AND i.statement = 'income'
  LEFT JOIN piv b ON b.ticker = p.ticker AND b.period_end = p.period_end AND b.statement = 'balance'
),
good AS (
  SELECT DISTINCT print_id, ticker, trade_ts, price FROM trade_prints WHERE lower(CAST(price AS VARCHAR)) <> 'nan'
),
last_print AS (
  SELECT ticker, trade_date, price AS close FROM (
    SELECT ticker, CAST(trade_ts AS DATE) AS trade_date, price,
      row_number() OVER (PARTITION BY ticker, CAST(trade_ts AS DATE) ORDER BY trade_ts DESC, print_id DESC) AS rn
    FROM good
  ) WHERE rn = 1
),
day_counts AS (
  SELECT ticker, CAST(trade_ts AS DATE) AS trade_date, count(DISTINCT print_id) AS prints
  FROM good GROUP BY ALL
),
daily AS (
  SELECT l.ticker, l.trade_date, l.close, d.prints
  FROM last_print l JOIN day_counts d ON l.ticker = d.ticker AND l.trade_date = d.trade_date
),
yearly AS (
  SELECT ticker, CAST(year(trade_date) AS INTEGER) AS year, avg(close) AS mean_close, count(*) AS days
  FROM daily GROUP BY ALL
),
resolved AS (
  SELECT p.*,
    coalesce(d.close, y.mean_close, 0.0) AS close_price,
    CASE WHEN d.close IS NOT NULL THEN 'exact' WHEN y.mean_close IS NOT NULL THEN 'year_mean' ELSE 'none' END AS price_source
  FROM joined p
  LEFT JOIN daily d ON d.ticker = p.ticker AND d.trade_date = p.period_end
  LEFT JOIN yearly y ON y.ticker = p.ticker AND y.year = year(p.period_end)
)
SELECT ticker, year, report_date, total_revenue, net_income, current_assets, current_liabilities, total_assets, total_liabilities, stockholders_equity, interest_expense, ebit, close_price, retained_earnings, market_cap FROM resolved
