-- annual_last_price: result statement over the input tables (DuckDB).
SELECT city_norm, year, price, last_date, source_region FROM annual
