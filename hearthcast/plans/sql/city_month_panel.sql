-- city_month_panel: result statement over the input tables (DuckDB).
SELECT RegionID, RegionName, State, Metro, date, year, zhvi, city_norm FROM panel
