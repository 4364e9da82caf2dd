-- missing_assessment_years: result statement over the input tables (DuckDB).
SELECT CAST(y AS INTEGER) AS year FROM range(2012, 2026) t(y) WHERE y NOT IN (SELECT year FROM edu)
