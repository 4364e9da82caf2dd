-- map_cells_by_zoom: result statement over the input tables (DuckDB).
WITH markers AS (
  SELECT s.horizon_years, s.snapshot_year AS year, s.city_norm, s.predicted_cagr, g.lat, g.lon, z.zoom, power(2, z.zoom) AS n
  FROM scored s JOIN geo_points g ON g.geo_key = s.city_norm, (SELECT unnest([6, 7, 8, 9, 10]) AS zoom) z
  WHERE NOT isnan(g.lat) AND NOT isnan(g.lon) AND abs(g.lat) <= 85 AND g.lon >= -180 AND g.lon < 180
)
SELECT horizon_years, year, zoom, CAST(floor(n * (lon + 180) / 360) AS INTEGER) AS x,
  CAST(floor(n * (1 - asinh(tan(radians(lat))) / pi()) / 2) AS INTEGER) AS y,
  count(*) AS markers, avg(lat) AS lat, avg(lon) AS lon, avg(predicted_cagr) AS mean_cagr,
  first(city_norm ORDER BY predicted_cagr DESC, city_norm) AS top_city
FROM markers GROUP BY horizon_years, year, zoom, 4, 5
