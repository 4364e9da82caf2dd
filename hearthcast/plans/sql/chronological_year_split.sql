-- chronological_year_split: result statement over the input tables (DuckDB).
WITH yrs AS (
  SELECT 5 AS horizon_years, snapshot_year, count(*) AS rows FROM m5
    WHERE price_momentum_3y IS NOT NULL AND y_cagr_5y IS NOT NULL GROUP BY snapshot_year
  UNION ALL
  SELECT 10, snapshot_year, count(*) FROM m10
    WHERE price_momentum_3y IS NOT NULL AND y_cagr_10y IS NOT NULL GROUP BY snapshot_year)
SELECT horizon_years, snapshot_year,
  CASE WHEN row_number() OVER (PARTITION BY horizon_years ORDER BY snapshot_year)
            <= floor(count(*) OVER (PARTITION BY horizon_years) * 0.7::DOUBLE) THEN 'train' ELSE 'validation' END AS role,
  rows
FROM yrs
