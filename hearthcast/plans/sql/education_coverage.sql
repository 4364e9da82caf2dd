-- education_coverage: result statement over the input tables (DuckDB).
SELECT horizon_years, snapshot_year, count(*) AS rows, count(e.edu_index) AS with_index,
  count(e.edu_index) / count(*) AS share
FROM stacked s LEFT JOIN edu e ON e.city_norm = s.city_norm AND e.year = s.snapshot_year GROUP BY ALL
