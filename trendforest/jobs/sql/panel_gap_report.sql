WITH regions AS (SELECT source_file, arg_min(location_name, line_no) AS region FROM mortality_rates GROUP BY source_file),
lines AS (SELECT m.*, r.region, lower(r.region) || ', ' || NULLIF(regexp_extract(lower(m.location_name), '^([^\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*)', 1), '') AS location_key
  FROM (SELECT DISTINCT * FROM mortality_rates) m JOIN regions r USING (source_file)
  WHERE m.location_name IS DISTINCT FROM r.region AND m.cause_name = 'Chronic obstructive pulmonary disease' AND m.sex = 'Both'),
f AS (SELECT * EXCLUDE (mx), CASE WHEN isnan(mx) THEN NULL ELSE mx END AS mx FROM lines WHERE location_key IS NOT NULL),
k AS (SELECT DISTINCT source_file, location_key, year_id FROM f WHERE year_id BETWEEN 1980 AND 2014)
SELECT source_file, location_key, year_id, CASE WHEN NOT EXISTS (SELECT 1 FROM k n WHERE n.source_file = k.source_file AND n.location_key = k.location_key AND n.year_id = k.year_id + 1) THEN 'no_next'
  WHEN k.year_id > 1980 AND NOT EXISTS (SELECT 1 FROM k p WHERE p.source_file = k.source_file AND p.location_key = k.location_key AND p.year_id = k.year_id - 1) THEN 'no_previous' END AS reason
FROM k WHERE year_id BETWEEN 1980 AND 2013 AND reason IS NOT NULL
