-- stand_in_holdout_metrics: result statement over the input tables (DuckDB).
WITH c AS (
  SELECT horizon_years, snapshot_year, price_momentum_3y, label FROM stacked
  WHERE price_level IS NOT NULL AND price_momentum_3y IS NOT NULL AND label IS NOT NULL),
roles AS (
  SELECT horizon_years, snapshot_year,
    row_number() OVER (PARTITION BY horizon_years ORDER BY snapshot_year)
      > floor(count(*) OVER (PARTITION BY horizon_years) * 0.7::DOUBLE) AS is_valid
  FROM (SELECT DISTINCT horizon_years, snapshot_year FROM c))
SELECT horizon_years, count(*) AS rows,
       sqrt(avg(pow(0.02 + 0.25 * price_momentum_3y - label, 2))) AS rmse,
       avg(abs(0.02 + 0.25 * price_momentum_3y - label)) AS mae
FROM c JOIN roles USING (horizon_years, snapshot_year) WHERE is_valid GROUP BY horizon_years
