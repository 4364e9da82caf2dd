-- growth_band_counts: result statement over the input tables (DuckDB).
SELECT snapshot_year, band,
  ['< −5%', '−5% to 0%', '0% to 2%', '2% to 4%', '4% to 6%', '6% to 8%', '≥ 8%'][band] AS band_label,
  count(*) AS cities, count(*) / sum(count(*)) OVER (PARTITION BY snapshot_year) AS share,
  count(*) FILTER (WHERE y_cagr_5y IS NULL) AS null_growth
FROM (SELECT snapshot_year, y_cagr_5y,
        CASE WHEN coalesce(y_cagr_5y, 0) < -0.05 THEN 1 WHEN coalesce(y_cagr_5y, 0) < 0 THEN 2
             WHEN coalesce(y_cagr_5y, 0) < 0.02 THEN 3 WHEN coalesce(y_cagr_5y, 0) < 0.04 THEN 4
             WHEN coalesce(y_cagr_5y, 0) < 0.06 THEN 5 WHEN coalesce(y_cagr_5y, 0) < 0.08 THEN 6 ELSE 7 END AS band
      FROM m5)
GROUP BY snapshot_year, band
