WITH regions AS (SELECT source_file, arg_min(location_name, line_no) AS region FROM mortality_rates GROUP BY source_file),
lines AS (SELECT m.*, r.region, lower(r.region) || ', ' || NULLIF(regexp_extract(lower(m.location_name), '^([^\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*)', 1), '') AS location_key
  FROM (SELECT DISTINCT * FROM mortality_rates) m JOIN regions r USING (source_file)
  WHERE m.location_name IS DISTINCT FROM r.region AND m.cause_name = 'Chronic obstructive pulmonary disease' AND m.sex = 'Both'),
f AS (SELECT * EXCLUDE (mx), CASE WHEN isnan(mx) THEN NULL ELSE mx END AS mx FROM lines WHERE location_key IS NOT NULL),
panel AS (SELECT r.measure_id, r.measure_name, r.location_id, r.location_name, r.fips, r.cause_id, r.cause_name, r.sex_id, r.sex, r.age_id, r.age_name, r.year_id, r.metric, r.mx, r.upper, r.lower, r.year_id::VARCHAR || ', ' || r.location_key AS key_id, n.mx AS n_mx, p.mx AS p_mx
FROM f r JOIN f n ON n.source_file = r.source_file AND n.location_key = r.location_key AND n.year_id = r.year_id + 1
LEFT JOIN f p ON p.source_file = r.source_file AND p.location_key = r.location_key AND p.year_id = r.year_id - 1 AND r.year_id > 1980
WHERE r.year_id BETWEEN 1980 AND 2013 AND (r.year_id = 1980 OR p.line_no IS NOT NULL))
SELECT key_id, mx, n_mx, CASE WHEN mx < n_mx THEN 1 ELSE 0 END AS class FROM panel
