-- metro_growth_summary: result statement over the input tables (DuckDB).
WITH cm AS (
  SELECT city_norm, regexp_replace(arg_max(Metro, RegionID), '^\s+|\s+$', '', 'g') AS metro
  FROM (SELECT DISTINCT city_norm, RegionID, Metro FROM panel) GROUP BY city_norm)
SELECT metro, snapshot_year, count(*) AS cities, avg(y_cagr_5y) AS mean_cagr, median(y_cagr_5y) AS median_cagr,
       arg_min(m5.city_norm, (-y_cagr_5y, m5.city_norm)) AS best_city, max(y_cagr_5y) AS best_cagr
FROM m5 JOIN cm USING (city_norm) WHERE y_cagr_5y IS NOT NULL GROUP BY metro, snapshot_year
