-- revision_stream_latest_values: result statement over the input tables (DuckDB).
SELECT RegionID, date, zhvi, released_at, versions FROM rev_latest
