-- realized_growth_leaders: result statement over the input tables (DuckDB).
SELECT CAST(row_number() OVER (ORDER BY y_cagr_5y DESC, city_norm) AS INTEGER) AS position,
       city_norm, y_cagr_5y, price_level, price_momentum_3y
FROM m5 WHERE snapshot_year = 2015 AND y_cagr_5y IS NOT NULL
ORDER BY y_cagr_5y DESC, city_norm LIMIT 50
