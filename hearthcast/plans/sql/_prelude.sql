-- Shared definitions for the result statements in this folder (DuckDB).
-- norm: matching key; geo: coordinate key; cagr: compound annual growth.
hv AS (SELECT DISTINCT * FROM home_values),
obs AS (
  SELECT RegionID, count(*) AS months_observed
  FROM (UNPIVOT (SELECT RegionID, COLUMNS('^m_[0-9]{4}_[0-9]{2}_[0-9]{2}$') FROM hv)
        ON COLUMNS('^m_') INTO NAME col VALUE v)
  WHERE NOT isnan(v)
  GROUP BY RegionID
),
base AS (
  SELECT hv.RegionID, hv.RegionName, hv.State, hv.Metro,
         CAST(coalesce(obs.months_observed, 0) AS INTEGER) AS months_observed,
         coalesce(hv.State = 'TX', false) AS state_ok,
         coalesce(hv.Metro IS NOT NULL AND regexp_matches(hv.Metro, '[^\s]'), false) AS metro_ok,
         coalesce(obs.months_observed, 0) >= 60 AS history_ok
  FROM hv LEFT JOIN obs USING (RegionID)
),
passing AS (SELECT * FROM base WHERE state_ok AND metro_ok AND history_ok),
metro_members AS (
  SELECT Metro, count(DISTINCT RegionName) AS members, count(DISTINCT RegionID) AS places
  FROM passing GROUP BY Metro
),
eligible AS (
  SELECT p.* FROM passing p JOIN metro_members m ON p.Metro = m.Metro WHERE m.members >= 3
),
panel AS (
  SELECT RegionID, RegionName, State, Metro,
         replace(substr(col, 3), '_', '-') AS date,
         CAST(substr(col, 3, 4) AS INTEGER) AS year,
         CASE WHEN isnan(v) THEN NULL ELSE v END AS zhvi,
         v AS raw_value,
         coalesce(trim(regexp_replace(regexp_replace(upper(RegionName), '[^A-Z0-9 ]', '', 'g'), ' +', ' ', 'g')), '') AS city_norm
  FROM (SELECT * FROM (SELECT hv.RegionID, hv.RegionName, hv.State, hv.Metro, COLUMNS('^m_[0-9]{4}_[0-9]{2}_[0-9]{2}$')
                       FROM hv WHERE hv.RegionID IN (SELECT RegionID FROM eligible))
        UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS('^m_'))))
),
annual AS (
  SELECT city_norm, year, zhvi AS price, date AS last_date, RegionID AS source_region
  FROM (SELECT *, row_number() OVER (PARTITION BY city_norm, year ORDER BY date DESC, RegionID DESC) AS rn
        FROM panel WHERE zhvi IS NOT NULL AND city_norm <> '')
  WHERE rn = 1
),
feat AS (
  SELECT a.city_norm, a.year, a.price,
         p.price AS past, f5.price AS fut5, f10.price AS fut10,
         CASE WHEN p.price > 0 AND a.price > 0 THEN pow(a.price / p.price, 1.0 / 3) - 1 END AS momentum
  FROM annual a
  LEFT JOIN annual p ON p.city_norm = a.city_norm AND p.year = a.year - 3
  LEFT JOIN annual f5 ON f5.city_norm = a.city_norm AND f5.year = a.year + 5
  LEFT JOIN annual f10 ON f10.city_norm = a.city_norm AND f10.year = a.year + 10
),
m5 AS (
  SELECT city_norm, year AS snapshot_year, price AS price_level, momentum AS price_momentum_3y,
         CASE WHEN price > 0 AND fut5 > 0 THEN pow(fut5 / price, 1.0 / 5) - 1 END AS y_cagr_5y
  FROM feat WHERE fut5 IS NOT NULL
),
m10 AS (
  SELECT city_norm, year AS snapshot_year, price AS price_level, momentum AS price_momentum_3y,
         CASE WHEN price > 0 AND fut10 > 0 THEN pow(fut10 / price, 1.0 / 10) - 1 END AS y_cagr_10y
  FROM feat WHERE fut10 IS NOT NULL
),
stacked AS (
  SELECT 5 AS horizon_years, city_norm, snapshot_year, price_level, price_momentum_3y, y_cagr_5y AS label FROM m5
  UNION ALL
  SELECT 10, city_norm, snapshot_year, price_level, price_momentum_3y, y_cagr_10y FROM m10
),
scored AS (
  SELECT *, 0.02 + 0.25 * coalesce(price_momentum_3y, 0) AS predicted_cagr FROM stacked
),
req AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn FROM forecast_requests)
  WHERE rn = 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY horizon_years, snapshot_year
                               ORDER BY predicted_cagr DESC, city_norm ASC) AS position
  FROM scored
),
rank_answers AS (
  SELECT r.request_id, CAST(k.position AS INTEGER) AS position, k.city_norm AS city, r.year,
         CAST(coalesce(r.h, 5) AS INTEGER) AS horizon_years,
         k.predicted_cagr, k.price_level, k.price_momentum_3y
  FROM req r
  JOIN ranked k ON k.horizon_years = coalesce(r.h, 5) AND k.snapshot_year = r.year
               AND k.position <= coalesce(r.top, 50)
  WHERE r.kind = 'rank' AND r.year IS NOT NULL AND coalesce(r.h, 5) IN (5, 10) AND coalesce(r.top, 50) >= 0
),
assess AS (
  SELECT 'campus_results' AS source, source_file, grade, city, TRY_CAST(trim(year) AS INTEGER) AS year,
         total_students AS raw_enrollment, pct_meets_grade_level AS raw_meets, pct_masters_grade_level AS raw_masters
  FROM campus_results
  UNION ALL
  SELECT 'district_results', source_file, grade, city,
         CAST(regexp_extract(regexp_replace(source_file, '\.[^.]*$', ''), '(20[0-9]{2})', 1) AS INTEGER),
         total_enrollment, students_meets_grade_level, students_masters_grade_level
  FROM district_results
),
assess_typed AS (
  SELECT *,
    coalesce(trim(regexp_replace(regexp_replace(upper(city), '[^A-Z0-9 ]', '', 'g'), ' +', ' ', 'g')), '') AS city_norm,
    CASE WHEN regexp_full_match(trim(raw_enrollment), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(raw_enrollment) AS DOUBLE) END AS enrollment,
    CASE WHEN regexp_full_match(trim(raw_meets), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(raw_meets) AS DOUBLE) END AS pct_meets,
    CASE WHEN regexp_full_match(trim(raw_masters), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(raw_masters) AS DOUBLE) END AS pct_masters
  FROM assess
),
edu AS (
  SELECT city_norm, year,
         sum(enrollment * (pct_meets + pct_masters) / 2.0) / sum(enrollment) AS edu_index,
         sum(enrollment * pct_meets) / sum(enrollment) AS staar_meets,
         sum(enrollment * pct_masters) / sum(enrollment) AS staar_masters,
         sum(enrollment) AS enrollment
  FROM assess_typed
  WHERE year IS NOT NULL AND enrollment > 0 AND pct_meets IS NOT NULL AND pct_masters IS NOT NULL
  GROUP BY city_norm, year
),
rev AS (SELECT DISTINCT * FROM value_revisions),
rev_latest AS (
  SELECT RegionID, date, arg_max_null(zhvi, released_at) AS zhvi, max(released_at) AS released_at,
         count(*) AS versions
  FROM rev GROUP BY RegionID, date
)
