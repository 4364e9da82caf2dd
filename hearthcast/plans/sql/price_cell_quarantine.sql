-- price_cell_quarantine: result statement over the input tables (DuckDB).
SELECT RegionID, date, CASE WHEN isnan(raw_value) THEN NULL ELSE raw_value END AS value,
       CASE WHEN isnan(raw_value) THEN 'nan' ELSE 'non_positive' END AS reason
FROM panel WHERE raw_value IS NOT NULL AND (isnan(raw_value) OR raw_value <= 0)
