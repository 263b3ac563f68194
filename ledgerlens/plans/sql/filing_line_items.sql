-- filing_line_items: DuckDB statement of the result, over tables registered as views.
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
    regexp_replace(regexp_replace(
      c2, '(?s)<[^>]*>', '', 'g'), '[\s\x{a0}$£€¥,]', '', 'g') AS amount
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
)
SELECT * FROM items
