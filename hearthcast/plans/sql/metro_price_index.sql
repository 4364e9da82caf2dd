-- metro_price_index: result statement over the input tables (DuckDB).
WITH v AS (
  SELECT regexp_replace(Metro, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS metro, RegionID, date,
    year * 12 + CAST(substr(date, 6, 2) AS INTEGER) AS month, CASE WHEN zhvi > 0 THEN ln(zhvi) END AS level
  FROM panel
),
steps AS (
  SELECT a.metro, a.date, a.month, a.level, a.level - b.level AS step
  FROM v a LEFT JOIN v b ON b.RegionID = a.RegionID AND b.month = a.month - 1
),
months AS (
  SELECT metro, date, month, count(step) AS places, coalesce(avg(step), 0) AS step, count(level) AS priced
  FROM steps GROUP BY metro, date, month
),
spans AS (SELECT metro, min(month) AS first, max(month) AS last FROM months WHERE priced > 0 GROUP BY metro)
SELECT m.metro, m.date, m.places, 100 * exp(sum(m.step) OVER (PARTITION BY m.metro ORDER BY m.month)) AS price_index
FROM months m JOIN spans s ON s.metro = m.metro AND m.month BETWEEN s.first AND s.last
