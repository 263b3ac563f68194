-- daily_close: DuckDB statement of the result, over tables registered as views.
WITH good AS (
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
)
SELECT ticker, trade_date, close, prints FROM daily
