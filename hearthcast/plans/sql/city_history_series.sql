-- city_history_series: result statement over the input tables (DuckDB).
SELECT city_norm, list(year ORDER BY year) AS years, list(price ORDER BY year) AS prices
FROM annual GROUP BY city_norm
