-- growth_map_layer: result statement over the input tables (DuckDB).
WITH top AS (
  SELECT horizon_years, snapshot_year AS year, CAST(position AS INTEGER) AS position, city_norm AS city, predicted_cagr,
         least(1.0, greatest(0.0, coalesce(predicted_cagr, 0) / greatest(0.12, max(coalesce(predicted_cagr, 0)) OVER (PARTITION BY horizon_years, snapshot_year)))) AS intensity
  FROM ranked WHERE position <= 200 AND snapshot_year = 2015),
layer AS (
  SELECT t.*, g.lat, g.lon,
    CASE WHEN coalesce(predicted_cagr, 0) < -0.05 THEN 1 WHEN coalesce(predicted_cagr, 0) < 0 THEN 2
         WHEN coalesce(predicted_cagr, 0) < 0.02 THEN 3 WHEN coalesce(predicted_cagr, 0) < 0.04 THEN 4
         WHEN coalesce(predicted_cagr, 0) < 0.06 THEN 5 WHEN coalesce(predicted_cagr, 0) < 0.08 THEN 6 ELSE 7 END AS band,
    CASE WHEN coalesce(predicted_cagr, 0) >= 0.12 THEN 5 WHEN coalesce(predicted_cagr, 0) >= 0.09 THEN 4
         WHEN coalesce(predicted_cagr, 0) >= 0.06 THEN 3 WHEN coalesce(predicted_cagr, 0) >= 0.03 THEN 2 ELSE 1 END AS si,
    6 + least(24, greatest(0, 200 * coalesce(predicted_cagr, 0))) AS radius
  FROM top t JOIN geo_points g ON g.geo_key = coalesce(trim(regexp_replace(regexp_replace(upper(t.city), '[^A-Z0-9 ]', ' ', 'g'), ' +', ' ', 'g')), ''))
SELECT horizon_years, position, city, lat, lon, predicted_cagr, intensity, band,
  ['#4b6cb7', '#88a8d8', '#c7c7c7', '#fee08b', '#fdae61', '#f46d43', '#d73027'][band] AS band_color,
  ['#4575b4', '#91bfdb', '#ffffbf', '#fdae61', '#d73027'][si] AS stop_color, radius FROM layer
