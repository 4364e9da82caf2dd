-- heat_intensity: result statement over the input tables (DuckDB).
SELECT request_id, position,
  least(1.0, greatest(0.0, coalesce(predicted_cagr, 0) / greatest(0.12, max(coalesce(predicted_cagr, 0)) OVER (PARTITION BY request_id)))) AS intensity
FROM rank_answers
