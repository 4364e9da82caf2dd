-- assessment_duplicate_files: result statement over the input tables (DuckDB).
WITH f AS (
  SELECT 'campus_results' AS source, source_file, count(*) AS rows,
         string_agg(r, '|' ORDER BY r) AS body
  FROM (SELECT DISTINCT source_file, to_json(struct_pack(campus, campus_name, city, grade, total_students,
          pct_meets_grade_level, pct_masters_grade_level, year))::VARCHAR AS r FROM campus_results) GROUP BY source_file
  UNION ALL
  SELECT 'district_results', source_file, count(*), string_agg(r, '|' ORDER BY r)
  FROM (SELECT DISTINCT source_file, to_json(struct_pack(district, district_name, city, grade, total_enrollment,
          students_meets_grade_level, students_masters_grade_level, school_year))::VARCHAR AS r FROM district_results) GROUP BY source_file)
SELECT a.source, a.source_file, b.source_file AS same_as, a.rows
FROM f a JOIN f b ON a.source = b.source AND a.body = b.body AND a.source_file > b.source_file
