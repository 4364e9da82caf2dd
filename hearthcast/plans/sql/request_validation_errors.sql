-- request_validation_errors: result statement over the input tables (DuckDB).
WITH r AS (
  SELECT *, coalesce(h, 5) AS hh,
    EXISTS (SELECT 1 FROM stacked s WHERE s.horizon_years = coalesce(req.h, 5) AND s.snapshot_year = req.year) AS year_ok,
    EXISTS (SELECT 1 FROM stacked s WHERE s.horizon_years = coalesce(req.h, 5) AND s.snapshot_year = req.year
            AND s.city_norm = coalesce(trim(regexp_replace(regexp_replace(upper(req.city), '[^A-Z0-9 ]', '', 'g'), ' +', ' ', 'g')), '')) AS row_ok
  FROM req),
e AS (
  SELECT request_id, kind,
    CASE WHEN kind <> 'batch' AND year IS NULL THEN 422
         WHEN kind = 'batch' AND (cities IS NULL OR year IS NULL) THEN 400
         WHEN hh NOT IN (5, 10) THEN 400
         WHEN kind = 'rank' AND top < 0 THEN 400
         WHEN kind = 'rank' AND NOT year_ok THEN 404
         WHEN kind = 'predict' AND NOT row_ok THEN 404 END AS status,
    CASE WHEN kind <> 'batch' AND year IS NULL THEN 'year is required'
         WHEN kind = 'batch' AND (cities IS NULL OR year IS NULL) THEN 'Invalid payload. Expect cities (list), year (int) and h (int).'
         WHEN hh NOT IN (5, 10) THEN 'Invalid horizon. Choose 5 or 10.'
         WHEN kind = 'rank' AND top < 0 THEN 'top must not be negative'
         WHEN kind = 'rank' AND NOT year_ok THEN 'No data found for snapshot_year=' || CAST(year AS VARCHAR)
         WHEN kind = 'predict' AND NOT row_ok THEN 'No features found for the specified city and year.' END AS detail
  FROM r)
SELECT request_id, kind, CAST(status AS INTEGER) AS status, detail FROM e WHERE status IS NOT NULL
