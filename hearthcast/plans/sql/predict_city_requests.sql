-- predict_city_requests: result statement over the input tables (DuckDB).
SELECT r.request_id, s.city_norm AS city, r.year, s.horizon_years, s.predicted_cagr,
       coalesce(s.price_level, 0) AS used_price_level, coalesce(s.price_momentum_3y, 0) AS used_momentum_3y
FROM req r JOIN scored s ON s.horizon_years = coalesce(r.h, 5) AND s.snapshot_year = r.year AND s.city_norm = coalesce(trim(regexp_replace(regexp_replace(upper(r.city), '[^A-Z0-9 ]', '', 'g'), ' +', ' ', 'g')), '')
WHERE r.kind = 'predict' AND r.year IS NOT NULL
