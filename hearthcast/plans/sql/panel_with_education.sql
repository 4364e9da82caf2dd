-- panel_with_education: result statement over the input tables (DuckDB).
SELECT s.horizon_years, s.city_norm, s.snapshot_year, s.price_level, s.price_momentum_3y,
  e.edu_index, e.staar_meets, e.staar_masters, e.enrollment, s.label
FROM stacked s LEFT JOIN edu e ON e.city_norm = s.city_norm AND e.year = s.snapshot_year
