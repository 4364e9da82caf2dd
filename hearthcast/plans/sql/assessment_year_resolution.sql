-- assessment_year_resolution: result statement over the input tables (DuckDB).
SELECT source, source_file, year,
  CASE WHEN source = 'campus_results' THEN 'column' ELSE 'file_name' END AS origin, count(*) AS rows
FROM assess GROUP BY ALL
