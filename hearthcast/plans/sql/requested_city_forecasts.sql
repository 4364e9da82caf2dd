-- requested_city_forecasts: result statement over the input tables (DuckDB).
WITH named AS (
  SELECT year, coalesce(h, 5) AS horizon_years, city AS name FROM req WHERE kind = 'predict'
  UNION ALL
  SELECT year, coalesce(h, 5), unnest(cities) FROM req WHERE kind = 'batch'),
asked AS (
  SELECT coalesce(trim(regexp_replace(regexp_replace(upper(name), '[^A-Z0-9 ]', '', 'g'), ' +', ' ', 'g')), '') AS city,
         year, CAST(horizon_years AS INTEGER) AS horizon_years, count(*) AS times_asked
  FROM named WHERE year IS NOT NULL AND horizon_years IN (5, 10) GROUP BY ALL)
SELECT a.*, s.predicted_cagr, s.price_level, s.price_momentum_3y
FROM asked a LEFT JOIN scored s ON s.horizon_years = a.horizon_years AND s.snapshot_year = a.year AND s.city_norm = a.city
