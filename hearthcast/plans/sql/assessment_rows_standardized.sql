-- assessment_rows_standardized: result statement over the input tables (DuckDB).
SELECT source, source_file, grade, city, city_norm, year, enrollment, pct_meets, pct_masters FROM assess_typed
