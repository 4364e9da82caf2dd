-- values_as_of: result statement over the input tables (DuckDB).
SELECT RegionID, date, arg_max_null(zhvi, released_at) AS zhvi, max(released_at) AS released_at
FROM rev WHERE ingested_at <= TIMESTAMPTZ '2025-06-01 00:00:00+00' GROUP BY RegionID, date
