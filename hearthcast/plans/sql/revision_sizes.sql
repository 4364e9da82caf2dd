-- revision_sizes: result statement over the input tables (DuckDB).
SELECT RegionID, date, count(*) AS versions, arg_min_null(zhvi, released_at) AS first_zhvi,
  arg_max_null(zhvi, released_at) AS final_zhvi,
  CASE WHEN arg_min_null(zhvi, released_at) <> 0 THEN (arg_max_null(zhvi, released_at) - arg_min_null(zhvi, released_at)) / arg_min_null(zhvi, released_at) END AS rel_change,
  arg_max_null(zhvi, released_at) IS NULL AS withdrawn
FROM rev GROUP BY RegionID, date
