-- snapshot_year_slice: result statement over the input tables (DuckDB).
SELECT horizon_years, city_norm, snapshot_year, price_level, price_momentum_3y, label FROM stacked WHERE snapshot_year = 2015
