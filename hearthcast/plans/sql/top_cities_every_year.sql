-- top_cities_every_year: result statement over the input tables (DuckDB).
SELECT horizon_years, snapshot_year, CAST(position AS INTEGER) AS position, city_norm, predicted_cagr
FROM ranked WHERE position <= 50
