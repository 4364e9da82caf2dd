-- value_revision_upsert: result statement over the input tables (DuckDB).
SELECT p.RegionID, p.date, CASE WHEN l.RegionID IS NOT NULL THEN l.zhvi ELSE p.zhvi END AS zhvi, p.city_norm, p.year
FROM panel p LEFT JOIN rev_latest l ON l.RegionID = p.RegionID AND l.date = p.date
