-- request_dedup: result statement over the input tables (DuckDB).
SELECT r.request_id, r.kind, r.city, r.cities, r.year, r.h, r.top, r.received_at, c.copies
FROM req r JOIN (SELECT request_id, count(*) AS copies FROM forecast_requests GROUP BY request_id) c USING (request_id)
