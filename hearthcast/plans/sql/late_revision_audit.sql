-- late_revision_audit: result statement over the input tables (DuckDB).
WITH d AS (
  SELECT *, (epoch_us(ingested_at) - epoch_us(released_at)) AS delay,
         (epoch_us(ingested_at) - epoch_us(released_at)) > 7 * 86400 * CAST(1000000 AS BIGINT) AS late FROM rev),
k AS (SELECT RegionID, date, arg_max_null(late, released_at) AS lost FROM d GROUP BY RegionID, date)
SELECT date,
  (SELECT count(*) FROM value_revisions v WHERE v.date = d.date) AS rows,
  count(*) AS distinct_rows, count(*) FILTER (WHERE late) AS late_rows,
  CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds,
  (SELECT count(*) FROM k WHERE k.date = d.date AND k.lost) AS lost_keys
FROM d GROUP BY date
