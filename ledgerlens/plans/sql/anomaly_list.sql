-- anomaly_list: DuckDB statement of the result, over tables registered as views.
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
)
SELECT ticker, year, Z_Score, Yearly_Avg_Z, Yearly_StdDev,
  CASE WHEN Z_Score > Yearly_Avg_Z THEN 'above' ELSE 'below' END AS direction
FROM compared WHERE Is_Anomaly = 'YES'
