-- assessment_files_incremental_index: result statement over the input tables (DuckDB).
SELECT * FROM edu
