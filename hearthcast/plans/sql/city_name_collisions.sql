-- city_name_collisions: result statement over the input tables (DuckDB).
SELECT city_norm, count(DISTINCT RegionID) AS places,
       list(DISTINCT RegionID ORDER BY RegionID) AS region_ids,
       coalesce(list(DISTINCT RegionName ORDER BY RegionName) FILTER (WHERE RegionName IS NOT NULL), []) AS raw_names
FROM (SELECT RegionID, RegionName,
             coalesce(trim(regexp_replace(regexp_replace(upper(RegionName), '[^A-Z0-9 ]', '', 'g'), ' +', ' ', 'g')), '') AS city_norm
      FROM eligible)
GROUP BY city_norm HAVING count(DISTINCT RegionID) >= 2
