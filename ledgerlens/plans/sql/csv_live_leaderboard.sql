-- csv_live_leaderboard: DuckDB statement of the final board, over tables registered as views.
WITH rows_ AS (
  SELECT filing_id, ticker, statement, period_end,
    regexp_extract_all(html, '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1) AS trs
  FROM filings
),
rows_x AS (
  SELECT filing_id, ticker, statement, period_end, unnest(trs) AS tr, generate_subscripts(trs, 1) AS pos
  FROM rows_
),
cells AS (
  SELECT *, regexp_extract_all(tr, '(?is)<td\b[^>]*>(.*?)</td\s*>', 1) AS tds FROM rows_x
),
cells2 AS (
  SELECT filing_id, ticker, statement, period_end, pos, tds[1] AS c1, tds[2] AS c2
  FROM cells WHERE len(tds) >= 2
),
labelled AS (
  SELECT *,
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      c1, '(?is)<sup\b[^>]*>.*?</sup\s*>', '', 'g'), '(?s)<[^>]*>', '', 'g'),
      '(?i)&nbsp;|&#160;|&#xa0;', ' ', 'g'), '(?i)&amp;|&#38;', '&', 'g'),
      '[\s\x{a0}]+', ' ', 'g'), '^ | $', '', 'g') AS label,
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      c2, '(?s)<[^>]*>', '', 'g'), '(?i)&nbsp;|&#160;|&#xa0;', ' ', 'g'), '(?i)&amp;|&#38;', '&', 'g'),
      '[\s\x{a0}$£€¥,]', '', 'g') AS amount
  FROM cells2
),
canon AS (
  SELECT unnest(['Total Revenue', 'Net Income', 'Interest Expense', 'EBIT', 'Current Assets', 'Current Liabilities', 'Total Assets', 'Total Liabilities Net Minority Interest', 'Stockholders Equity', 'Retained Earnings', 'Market Cap']) AS line_item
),
matched AS (
  SELECT l.*, c.line_item,
    CASE WHEN regexp_full_match(amount, '[-—]') THEN 0.0
         WHEN regexp_full_match(amount, '\(([0-9]+(\.[0-9]+)?)\)') THEN -CAST(regexp_extract(amount, '\(([0-9]+(\.[0-9]+)?)\)', 1) AS DOUBLE)
         WHEN regexp_full_match(amount, '-([0-9]+(\.[0-9]+)?)') THEN -CAST(substr(amount, 2) AS DOUBLE)
         WHEN regexp_full_match(amount, '[0-9]+(\.[0-9]+)?') THEN CAST(amount AS DOUBLE) END AS value
  FROM labelled l JOIN canon c ON lower(l.label) = lower(c.line_item)
),
items AS (
  SELECT filing_id, ticker, statement, period_end, line_item, value FROM (
    SELECT *, row_number() OVER (PARTITION BY filing_id, line_item ORDER BY pos) AS rn FROM matched
  ) WHERE rn = 1
),
counted AS (
  SELECT filing_id, ticker, statement, period_end FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, statement, period_end ORDER BY filed_at DESC, filing_id DESC) AS rn
    FROM filings
  ) WHERE rn = 1
),
fpiv AS (
  SELECT c.ticker, c.statement, c.period_end,
    max(it.value) FILTER (WHERE it.line_item = 'Total Revenue') AS v_total_revenue,
    max(it.value) FILTER (WHERE it.line_item = 'Net Income') AS v_net_income,
    max(it.value) FILTER (WHERE it.line_item = 'Interest Expense') AS v_interest_expense,
    max(it.value) FILTER (WHERE it.line_item = 'EBIT') AS v_ebit,
    max(it.value) FILTER (WHERE it.line_item = 'Current Assets') AS v_current_assets,
    max(it.value) FILTER (WHERE it.line_item = 'Current Liabilities') AS v_current_liabilities,
    max(it.value) FILTER (WHERE it.line_item = 'Total Assets') AS v_total_assets,
    max(it.value) FILTER (WHERE it.line_item = 'Total Liabilities Net Minority Interest') AS v_total_liabilities,
    max(it.value) FILTER (WHERE it.line_item = 'Stockholders Equity') AS v_stockholders_equity,
    max(it.value) FILTER (WHERE it.line_item = 'Retained Earnings') AS v_retained_earnings,
    max(it.value) FILTER (WHERE it.line_item = 'Market Cap') AS v_market_cap
  FROM counted c LEFT JOIN items it ON it.filing_id = c.filing_id
  GROUP BY c.ticker, c.statement, c.period_end
),
freports AS (
  SELECT i.ticker, i.period_end, CAST(year(i.period_end) AS INTEGER) AS year,
    strftime(i.period_end, '%Y-%m-%d') AS report_date,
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
  FROM fpiv i LEFT JOIN fpiv b ON b.ticker = i.ticker AND b.period_end = i.period_end AND b.statement = 'balance'
  WHERE i.statement = 'income'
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
  FROM freports p
  LEFT JOIN daily d ON d.ticker = p.ticker AND d.trade_date = p.period_end
  LEFT JOIN yearly y ON y.ticker = p.ticker AND y.year = year(p.period_end)
),
latest AS (
  SELECT ticker, year, report_date, total_revenue, net_income, current_assets, current_liabilities, total_assets, total_liabilities, stockholders_equity, interest_expense, ebit, close_price, retained_earnings, market_cap FROM resolved WHERE ticker IS NOT NULL AND trim(ticker) <> '' AND year IS NOT NULL
),
scored_clean AS (
  SELECT ticker, year,
    CASE WHEN isfinite(current_assets) AND lower(CAST(current_assets AS VARCHAR)) <> 'nan' THEN current_assets END AS ca,
    CASE WHEN isfinite(current_liabilities) AND lower(CAST(current_liabilities AS VARCHAR)) <> 'nan' THEN current_liabilities END AS cl,
    CASE WHEN isfinite(total_assets) AND lower(CAST(total_assets AS VARCHAR)) <> 'nan' THEN total_assets END AS ta,
    CASE WHEN isfinite(retained_earnings) AND lower(CAST(retained_earnings AS VARCHAR)) <> 'nan' THEN retained_earnings END AS re,
    CASE WHEN isfinite(ebit) AND lower(CAST(ebit AS VARCHAR)) <> 'nan' THEN ebit END AS eb,
    CASE WHEN isfinite(market_cap) AND lower(CAST(market_cap AS VARCHAR)) <> 'nan' THEN market_cap END AS mc,
    CASE WHEN isfinite(total_liabilities) AND lower(CAST(total_liabilities AS VARCHAR)) <> 'nan' THEN total_liabilities END AS tl,
    CASE WHEN isfinite(total_revenue) AND lower(CAST(total_revenue AS VARCHAR)) <> 'nan' THEN total_revenue END AS tr
  FROM latest
),
scored_factors AS (
  SELECT ticker, year, ca - cl AS working_capital,
    CASE WHEN ta <> 0 THEN (ca - cl) / ta END AS X1,
    CASE WHEN ta <> 0 THEN re / ta END AS X2,
    CASE WHEN ta <> 0 THEN eb / ta END AS X3,
    CASE WHEN tl <> 0 THEN mc / tl END AS X4,
    CASE WHEN ta <> 0 THEN tr / ta END AS X5
  FROM scored_clean
),
scored_z AS (
  SELECT *, ((((1.2::DOUBLE * X1) + 1.4::DOUBLE * X2) + 3.3::DOUBLE * X3) + 0.6::DOUBLE * X4) + 1.0::DOUBLE * X5 AS z_raw
  FROM scored_factors
),
scored AS (
  SELECT ticker, year, working_capital, X1, X2, X3, X4, X5, CASE WHEN abs(z_raw) < 1e17 THEN round((z_raw)::VARCHAR::DECIMAL(38,20), 2)::DOUBLE ELSE round(z_raw, 2) END AS Z_Score,
    CASE WHEN CASE WHEN abs(z_raw) < 1e17 THEN round((z_raw)::VARCHAR::DECIMAL(38,20), 2)::DOUBLE ELSE round(z_raw, 2) END > 2.99 THEN 'Safe (Green)'
         WHEN CASE WHEN abs(z_raw) < 1e17 THEN round((z_raw)::VARCHAR::DECIMAL(38,20), 2)::DOUBLE ELSE round(z_raw, 2) END >= 1.81 THEN 'Grey (Caution)'
         ELSE 'Distress (Red)' END AS Health_Zone
  FROM scored_z
),
ystats_sums AS (
  SELECT year, count(*) AS reports, count(Z_Score) AS scored,
    sum(CAST(round(Z_Score * 100) AS HUGEINT)) AS s,
    sum(CAST(round(Z_Score * 100) AS HUGEINT) * CAST(round(Z_Score * 100) AS HUGEINT)) AS q
  FROM scored GROUP BY year
),
ystats AS (
  SELECT year, reports, scored,
    CASE WHEN scored > 0 THEN sign(s) * ((2 * abs(s) + scored) // (2 * scored)) / 100.0 END::DOUBLE AS Yearly_Avg_Z,
    CASE WHEN scored >= 2 THEN CASE WHEN abs(sqrt((scored * q - s * s)::DOUBLE / (scored * (scored - 1))::DOUBLE) / 100.0) < 1e17 THEN round((sqrt((scored * q - s * s)::DOUBLE / (scored * (scored - 1))::DOUBLE) / 100.0)::VARCHAR::DECIMAL(38,20), 2)::DOUBLE ELSE round(sqrt((scored * q - s * s)::DOUBLE / (scored * (scored - 1))::DOUBLE) / 100.0, 2) END
         ELSE 0.0 END::DOUBLE AS Yearly_StdDev
  FROM ystats_sums
),
compared AS (
  SELECT s.ticker, s.year, s.Z_Score, s.Health_Zone, t.Yearly_Avg_Z, t.Yearly_StdDev,
    CASE WHEN s.Z_Score > t.Yearly_Avg_Z THEN 'Outperforming' ELSE 'Underperforming' END AS Performance,
    CASE WHEN abs(s.Z_Score - t.Yearly_Avg_Z) > 2 * t.Yearly_StdDev THEN 'YES' ELSE 'No' END AS Is_Anomaly
  FROM scored s JOIN ystats t ON s.year IS NOT DISTINCT FROM t.year
),
ranked AS (
  SELECT c.*, CAST(rank() OVER (PARTITION BY year ORDER BY Z_Score DESC NULLS LAST) AS INTEGER) AS Rank
  FROM compared c
)
SELECT year, Rank, ticker, Z_Score, Health_Zone, Performance, Is_Anomaly, Yearly_Avg_Z
FROM ranked WHERE Rank <= 5
ORDER BY year, Rank, ticker
