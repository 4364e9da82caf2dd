-- comparable_cities: result statement over the input tables (DuckDB).
WITH priced AS (
  SELECT city_norm, list(price ORDER BY year) AS p FROM annual
  WHERE price > 0 AND year BETWEEN 2015 AND 2025 GROUP BY city_norm HAVING count(*) = 11),
growths AS (SELECT city_norm, [p[i + 1] / p[i] - 1 FOR i IN range(1, 11)] AS g FROM priced),
pairs AS (
  SELECT a.city_norm, b.city_norm AS similar_city, list_distance(a.g, b.g) / sqrt(10) AS distance
  FROM growths a JOIN growths b ON a.city_norm <> b.city_norm)
SELECT city_norm, CAST(row_number() OVER (PARTITION BY city_norm ORDER BY distance, similar_city) AS INTEGER) AS position,
  similar_city, distance
FROM pairs QUALIFY position <= 5
