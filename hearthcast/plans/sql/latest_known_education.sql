-- latest_known_education: result statement over the input tables (DuckDB).
SELECT f.city_norm, f.year, e.year AS index_year, f.year - e.year AS age_years,
  e.edu_index, e.staar_meets, e.staar_masters, e.enrollment
FROM feat f LEFT JOIN edu e ON e.city_norm = f.city_norm
  AND e.year = (SELECT max(k.year) FROM edu k WHERE k.city_norm = f.city_norm AND k.year BETWEEN f.year - 3 AND f.year)
