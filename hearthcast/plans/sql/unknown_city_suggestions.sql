-- Every unknown requested name compared with every known city.
WITH named AS (
  SELECT request_id, city AS raw FROM forecast_requests WHERE kind = 'predict'
  UNION ALL
  SELECT request_id, unnest(cities) FROM forecast_requests WHERE kind = 'batch'
),
names AS (
  SELECT coalesce(trim(regexp_replace(regexp_replace(upper(raw), '[^A-Z0-9 ]', '', 'g'), ' +', ' ', 'g')), '') AS name,
         count(DISTINCT request_id) AS requests
  FROM named GROUP BY 1
),
known AS (SELECT DISTINCT city_norm AS city FROM stacked),
near AS (
  SELECT name, city, levenshtein(name, city) AS distance
  FROM names, known WHERE levenshtein(name, city) <= 2
),
best AS (
  SELECT * FROM near QUALIFY row_number() OVER (PARTITION BY name ORDER BY distance, city) = 1
)
SELECT name, requests, city AS suggestion, CAST(distance AS INTEGER) AS distance
FROM names LEFT JOIN best USING (name)
WHERE name <> '' AND name NOT IN (SELECT city FROM known)
