-- request_counts_daily: result statement over the input tables (DuckDB).
SELECT CAST(sent_at AT TIME ZONE 'UTC' AS DATE) AS day, kind, count(*) AS requests,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(sent_at) > 3600 * CAST(1000000 AS BIGINT)) AS late_requests,
  sum(CASE WHEN kind = 'predict' AND city IS NOT NULL THEN 1 ELSE 0 END
      + CASE WHEN kind = 'batch' THEN coalesce(len(list_filter(cities, lambda x: x IS NOT NULL)), 0) ELSE 0 END) AS named_cities
FROM req GROUP BY ALL
