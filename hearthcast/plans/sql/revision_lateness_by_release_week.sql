-- Exact delay percentiles per UTC week of release.
WITH per_release AS (
  SELECT RegionID, date, released_at, max(epoch_us(ingested_at) - epoch_us(released_at)) AS delay
  FROM value_revisions GROUP BY ALL
)
SELECT CAST(date_trunc('week', released_at AT TIME ZONE 'UTC') AS DATE) AS week_start,
       count(*) AS releases,
       CAST(floor(quantile_disc(delay, 0.5) / 1e6) AS BIGINT) AS p50_seconds,
       CAST(floor(quantile_disc(delay, 0.9) / 1e6) AS BIGINT) AS p90_seconds,
       CAST(floor(quantile_disc(delay, 0.99) / 1e6) AS BIGINT) AS p99_seconds,
       CAST(floor(max(delay) / 1e6) AS BIGINT) AS max_seconds,
       count(*) FILTER (WHERE delay > 7 * 86400 * 1000000::BIGINT) AS late_releases
FROM per_release GROUP BY 1
