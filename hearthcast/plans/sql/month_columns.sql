-- month_columns: result statement over the input tables (DuckDB).
SELECT replace(substr(column_name, 3), '_', '-') AS label,
       CAST(row_number() OVER (ORDER BY column_index) AS INTEGER) AS position,
       CAST(substr(column_name, 3, 4) AS INTEGER) AS year, CAST(substr(column_name, 8, 2) AS INTEGER) AS month
FROM (SELECT column_name, row_number() OVER () AS column_index FROM (DESCRIBE home_values))
WHERE regexp_full_match(column_name, 'm_[0-9]{4}_[0-9]{2}_[0-9]{2}')
