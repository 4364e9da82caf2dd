-- eligible_metro_cities: result statement over the input tables (DuckDB).
SELECT RegionID, RegionName, State, Metro, months_observed FROM eligible
