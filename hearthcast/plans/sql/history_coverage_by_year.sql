-- history_coverage_by_year: result statement over the input tables (DuckDB).
SELECT y.year,
  (SELECT count(DISTINCT city_norm) FROM annual a WHERE a.year = y.year) AS cities_priced,
  (SELECT count(*) FROM m5 WHERE snapshot_year = y.year) AS rows_5y,
  (SELECT count(*) FROM m10 WHERE snapshot_year = y.year) AS rows_10y,
  (SELECT count(price_momentum_3y) FROM m5 WHERE snapshot_year = y.year) AS with_momentum_5y
FROM (SELECT DISTINCT CAST(substr(column_name, 3, 4) AS INTEGER) AS year FROM (DESCRIBE home_values)
      WHERE regexp_full_match(column_name, 'm_[0-9]{4}_[0-9]{2}_[0-9]{2}')) y
