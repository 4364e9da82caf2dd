-- duplicate_region_rows: result statement over the input tables (DuckDB).
SELECT RegionID, count(*) AS copies,
       count(DISTINCT h) = 1 AS identical
FROM (SELECT RegionID, hash(COLUMNS(* EXCLUDE (RegionID))) AS h FROM home_values) GROUP BY RegionID HAVING count(*) >= 2
