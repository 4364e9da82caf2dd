-- metro_city_counts: result statement over the input tables (DuckDB).
SELECT Metro, members, places, members >= 3 AS kept FROM metro_members
