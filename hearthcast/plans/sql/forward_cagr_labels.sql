-- forward_cagr_labels: result statement over the input tables (DuckDB).
SELECT city_norm, year, 5 AS horizon_years, price AS start_price, fut5 AS end_price,
       CASE WHEN price > 0 AND fut5 > 0 THEN pow(fut5 / price, 1.0 / 5) - 1 END AS cagr FROM feat WHERE fut5 IS NOT NULL
UNION ALL
SELECT city_norm, year, 10, price, fut10,
       CASE WHEN price > 0 AND fut10 > 0 THEN pow(fut10 / price, 1.0 / 10) - 1 END FROM feat WHERE fut10 IS NOT NULL
