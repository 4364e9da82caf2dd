-- trailing_momentum_3y: result statement over the input tables (DuckDB).
SELECT city_norm, year, price AS price_level, momentum AS price_momentum_3y FROM feat
