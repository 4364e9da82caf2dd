-- growth_symbols: result statement over the input tables (DuckDB).
SELECT request_id, position, band,
  ['#4b6cb7', '#88a8d8', '#c7c7c7', '#fee08b', '#fdae61', '#f46d43', '#d73027'][band] AS band_color,
  ['< −5%', '−5% to 0%', '0% to 2%', '2% to 4%', '4% to 6%', '6% to 8%', '≥ 8%'][band] AS band_label,
  [0.0, 0.03, 0.06, 0.09, 0.12][si] AS stop,
  ['#4575b4', '#91bfdb', '#ffffbf', '#fdae61', '#d73027'][si] AS stop_color,
  6 + least(24, greatest(0, 200 * x)) AS radius
FROM (SELECT *, coalesce(predicted_cagr, 0) AS x,
        CASE WHEN coalesce(predicted_cagr, 0) < -0.05 THEN 1 WHEN coalesce(predicted_cagr, 0) < 0 THEN 2
             WHEN coalesce(predicted_cagr, 0) < 0.02 THEN 3 WHEN coalesce(predicted_cagr, 0) < 0.04 THEN 4
             WHEN coalesce(predicted_cagr, 0) < 0.06 THEN 5 WHEN coalesce(predicted_cagr, 0) < 0.08 THEN 6 ELSE 7 END AS band,
        CASE WHEN coalesce(predicted_cagr, 0) >= 0.12 THEN 5 WHEN coalesce(predicted_cagr, 0) >= 0.09 THEN 4
             WHEN coalesce(predicted_cagr, 0) >= 0.06 THEN 3 WHEN coalesce(predicted_cagr, 0) >= 0.03 THEN 2 ELSE 1 END AS si
      FROM rank_answers)
