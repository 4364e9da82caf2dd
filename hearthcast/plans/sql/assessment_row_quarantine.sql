-- assessment_row_quarantine: result statement over the input tables (DuckDB).
SELECT source, source_file, city, raw_enrollment, raw_meets, raw_masters,
  CASE WHEN year IS NULL THEN 'no_year' WHEN enrollment IS NULL THEN 'bad_enrollment'
       WHEN enrollment <= 0 THEN 'non_positive_enrollment' ELSE 'bad_metric' END AS reason
FROM assess_typed WHERE year IS NULL OR enrollment IS NULL OR enrollment <= 0 OR pct_meets IS NULL OR pct_masters IS NULL
