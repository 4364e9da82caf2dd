-- predict_batch_requests: result statement over the input tables (DuckDB).
WITH items AS (
  SELECT r.request_id, r.year, CAST(coalesce(r.h, 5) AS INTEGER) AS horizon_years,
         CAST(unnest(generate_series(1, len(r.cities))) AS INTEGER) AS position, unnest(r.cities) AS name
  FROM req r
  WHERE r.kind = 'batch' AND r.cities IS NOT NULL AND r.year IS NOT NULL AND coalesce(r.h, 5) IN (5, 10))
SELECT i.request_id, i.position, coalesce(trim(regexp_replace(regexp_replace(upper(i.name), '[^A-Z0-9 ]', '', 'g'), ' +', ' ', 'g')), '') AS city, i.year, i.horizon_years, s.predicted_cagr,
       CASE WHEN s.city_norm IS NULL THEN 'No features found for the specified city and year' END AS error
FROM items i LEFT JOIN scored s ON s.horizon_years = i.horizon_years AND s.snapshot_year = i.year
                               AND s.city_norm = coalesce(trim(regexp_replace(regexp_replace(upper(i.name), '[^A-Z0-9 ]', '', 'g'), ' +', ' ', 'g')), '')
