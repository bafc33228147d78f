WITH regions AS (SELECT source_file, arg_min(location_name, line_no) AS region FROM mortality_rates GROUP BY source_file),
lines AS (SELECT m.*, r.region, lower(r.region) || ', ' || NULLIF(regexp_extract(lower(m.location_name), '^([^\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*)', 1), '') AS location_key
  FROM (SELECT DISTINCT * FROM mortality_rates) m JOIN regions r USING (source_file)
  WHERE m.location_name IS DISTINCT FROM r.region AND m.cause_name = 'Chronic obstructive pulmonary disease' AND m.sex = 'Both'),
f AS (SELECT * EXCLUDE (mx), CASE WHEN isnan(mx) THEN NULL ELSE mx END AS mx FROM lines WHERE location_key IS NOT NULL),
panel AS (SELECT r.measure_id, r.measure_name, r.location_id, r.location_name, r.fips, r.cause_id, r.cause_name, r.sex_id, r.sex, r.age_id, r.age_name, r.year_id, r.metric, r.mx, r.upper, r.lower, r.year_id::VARCHAR || ', ' || r.location_key AS key_id, n.mx AS n_mx, p.mx AS p_mx
FROM f r JOIN f n ON n.source_file = r.source_file AND n.location_key = r.location_key AND n.year_id = r.year_id + 1
LEFT JOIN f p ON p.source_file = r.source_file AND p.location_key = r.location_key AND p.year_id = r.year_id - 1 AND r.year_id > 1980
WHERE r.year_id BETWEEN 1980 AND 2013 AND (r.year_id = 1980 OR p.line_no IS NOT NULL)),
typed AS (SELECT source_file, state, county, year AS year_text, year || ', ' || lower(state) || ', ' || lower(county) || ' county' AS key_id,
  CASE WHEN CASE WHEN year IS NULL OR trim(year, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(year, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(year, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END = 1 THEN CAST(CAST(trim(year, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) AS INTEGER) END AS year,
  CASE WHEN CASE WHEN days_with_aqi IS NULL OR trim(days_with_aqi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(days_with_aqi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(days_with_aqi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END = 1 THEN CAST(CAST(trim(days_with_aqi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) AS INTEGER) END AS days_with_aqi,
  CASE WHEN CASE WHEN good_days IS NULL OR trim(good_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(good_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(good_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END = 1 THEN CAST(CAST(trim(good_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) AS INTEGER) END AS good_days,
  CASE WHEN CASE WHEN moderate_days IS NULL OR trim(moderate_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(moderate_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(moderate_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END = 1 THEN CAST(CAST(trim(moderate_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) AS INTEGER) END AS moderate_days,
  CASE WHEN CASE WHEN unhealthy_sensitive_days IS NULL OR trim(unhealthy_sensitive_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(unhealthy_sensitive_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(unhealthy_sensitive_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END = 1 THEN CAST(CAST(trim(unhealthy_sensitive_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) AS INTEGER) END AS unhealthy_sensitive_days,
  CASE WHEN CASE WHEN unhealthy_days IS NULL OR trim(unhealthy_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(unhealthy_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(unhealthy_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END = 1 THEN CAST(CAST(trim(unhealthy_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) AS INTEGER) END AS unhealthy_days,
  CASE WHEN CASE WHEN very_unhealthy_days IS NULL OR trim(very_unhealthy_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(very_unhealthy_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(very_unhealthy_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END = 1 THEN CAST(CAST(trim(very_unhealthy_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) AS INTEGER) END AS very_unhealthy_days,
  CASE WHEN CASE WHEN hazardous_days IS NULL OR trim(hazardous_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(hazardous_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(hazardous_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END = 1 THEN CAST(CAST(trim(hazardous_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) AS INTEGER) END AS hazardous_days,
  CASE WHEN CASE WHEN max_aqi IS NULL OR trim(max_aqi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN regexp_full_match(trim(max_aqi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 1 ELSE 2 END = 1 THEN CAST(trim(max_aqi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS max_aqi,
  CASE WHEN CASE WHEN p90_aqi IS NULL OR trim(p90_aqi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN regexp_full_match(trim(p90_aqi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 1 ELSE 2 END = 1 THEN CAST(trim(p90_aqi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS p90_aqi,
  CASE WHEN CASE WHEN median_aqi IS NULL OR trim(median_aqi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN regexp_full_match(trim(median_aqi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 1 ELSE 2 END = 1 THEN CAST(trim(median_aqi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) END AS median_aqi,
  CASE WHEN CASE WHEN days_co IS NULL OR trim(days_co, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(days_co, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(days_co, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END = 1 THEN CAST(CAST(trim(days_co, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) AS INTEGER) END AS days_co,
  CASE WHEN CASE WHEN days_no2 IS NULL OR trim(days_no2, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(days_no2, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(days_no2, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END = 1 THEN CAST(CAST(trim(days_no2, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) AS INTEGER) END AS days_no2,
  CASE WHEN CASE WHEN days_ozone IS NULL OR trim(days_ozone, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(days_ozone, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(days_ozone, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END = 1 THEN CAST(CAST(trim(days_ozone, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) AS INTEGER) END AS days_ozone,
  CASE WHEN CASE WHEN days_so2 IS NULL OR trim(days_so2, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(days_so2, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(days_so2, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END = 1 THEN CAST(CAST(trim(days_so2, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) AS INTEGER) END AS days_so2,
  CASE WHEN CASE WHEN days_pm25 IS NULL OR trim(days_pm25, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(days_pm25, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(days_pm25, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END = 1 THEN CAST(CAST(trim(days_pm25, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) AS INTEGER) END AS days_pm25,
  CASE WHEN CASE WHEN days_pm10 IS NULL OR trim(days_pm10, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(days_pm10, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(days_pm10, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END = 1 THEN CAST(CAST(trim(days_pm10, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE) AS INTEGER) END AS days_pm10,
  list_contains([CASE WHEN year IS NULL OR trim(year, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(year, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(year, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END, CASE WHEN days_with_aqi IS NULL OR trim(days_with_aqi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(days_with_aqi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(days_with_aqi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END, CASE WHEN good_days IS NULL OR trim(good_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(good_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(good_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END, CASE WHEN moderate_days IS NULL OR trim(moderate_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(moderate_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(moderate_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END, CASE WHEN unhealthy_sensitive_days IS NULL OR trim(unhealthy_sensitive_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(unhealthy_sensitive_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(unhealthy_sensitive_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END, CASE WHEN unhealthy_days IS NULL OR trim(unhealthy_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(unhealthy_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(unhealthy_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END, CASE WHEN very_unhealthy_days IS NULL OR trim(very_unhealthy_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(very_unhealthy_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(very_unhealthy_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END, CASE WHEN hazardous_days IS NULL OR trim(hazardous_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(hazardous_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(hazardous_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END, CASE WHEN max_aqi IS NULL OR trim(max_aqi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN regexp_full_match(trim(max_aqi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 1 ELSE 2 END, CASE WHEN p90_aqi IS NULL OR trim(p90_aqi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN regexp_full_match(trim(p90_aqi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 1 ELSE 2 END, CASE WHEN median_aqi IS NULL OR trim(median_aqi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN regexp_full_match(trim(median_aqi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 1 ELSE 2 END, CASE WHEN days_co IS NULL OR trim(days_co, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(days_co, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(days_co, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END, CASE WHEN days_no2 IS NULL OR trim(days_no2, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(days_no2, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(days_no2, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END, CASE WHEN days_ozone IS NULL OR trim(days_ozone, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(days_ozone, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(days_ozone, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END, CASE WHEN days_so2 IS NULL OR trim(days_so2, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(days_so2, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(days_so2, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END, CASE WHEN days_pm25 IS NULL OR trim(days_pm25, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(days_pm25, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(days_pm25, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END, CASE WHEN days_pm10 IS NULL OR trim(days_pm10, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(days_pm10, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(days_pm10, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END], 2) AS bad,
  list_contains([CASE WHEN year IS NULL OR trim(year, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(year, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(year, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END, CASE WHEN days_with_aqi IS NULL OR trim(days_with_aqi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(days_with_aqi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(days_with_aqi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END, CASE WHEN good_days IS NULL OR trim(good_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(good_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(good_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END, CASE WHEN moderate_days IS NULL OR trim(moderate_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(moderate_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(moderate_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END, CASE WHEN unhealthy_sensitive_days IS NULL OR trim(unhealthy_sensitive_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(unhealthy_sensitive_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(unhealthy_sensitive_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END, CASE WHEN unhealthy_days IS NULL OR trim(unhealthy_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(unhealthy_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(unhealthy_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END, CASE WHEN very_unhealthy_days IS NULL OR trim(very_unhealthy_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(very_unhealthy_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(very_unhealthy_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END, CASE WHEN hazardous_days IS NULL OR trim(hazardous_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(hazardous_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(hazardous_days, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END, CASE WHEN max_aqi IS NULL OR trim(max_aqi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN regexp_full_match(trim(max_aqi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 1 ELSE 2 END, CASE WHEN p90_aqi IS NULL OR trim(p90_aqi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN regexp_full_match(trim(p90_aqi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 1 ELSE 2 END, CASE WHEN median_aqi IS NULL OR trim(median_aqi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN regexp_full_match(trim(median_aqi, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 1 ELSE 2 END, CASE WHEN days_co IS NULL OR trim(days_co, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(days_co, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(days_co, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END, CASE WHEN days_no2 IS NULL OR trim(days_no2, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(days_no2, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(days_no2, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END, CASE WHEN days_ozone IS NULL OR trim(days_ozone, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(days_ozone, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(days_ozone, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END, CASE WHEN days_so2 IS NULL OR trim(days_so2, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(days_so2, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(days_so2, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END, CASE WHEN days_pm25 IS NULL OR trim(days_pm25, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(days_pm25, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(days_pm25, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END, CASE WHEN days_pm10 IS NULL OR trim(days_pm10, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 0 WHEN (regexp_full_match(trim(days_pm10, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[+-]?[0-9]+(\.0*)?') AND abs(TRY_CAST(trim(days_pm10, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS DOUBLE)) <= 2147483647) THEN 1 ELSE 2 END], 0) AS missing
FROM air_quality_annual),
clean AS (SELECT state, county, year, days_with_aqi, good_days, moderate_days, unhealthy_sensitive_days, unhealthy_days, very_unhealthy_days, hazardous_days, max_aqi, p90_aqi, median_aqi, days_co, days_no2, days_ozone, days_so2, days_pm25, days_pm10, key_id FROM typed WHERE year_text IS DISTINCT FROM 'Year' AND NOT bad),
labelled AS (SELECT e.state, e.county, e.year, e.days_with_aqi, e.good_days, e.moderate_days, e.unhealthy_sensitive_days, e.unhealthy_days, e.very_unhealthy_days, e.hazardous_days, e.max_aqi, e.p90_aqi, e.median_aqi, e.days_co, e.days_no2, e.days_ozone, e.days_so2, e.days_pm25, e.days_pm10, e.key_id, p.measure_id, p.measure_name, p.location_id, p.location_name, p.fips, p.cause_id, p.cause_name, p.sex_id, p.sex, p.age_id, p.age_name, p.year_id, p.metric, p.mx, p.upper, p.lower, p.n_mx, p.p_mx, CASE WHEN p.mx < p.n_mx THEN 1 ELSE 0 END AS class
  FROM clean e JOIN panel p ON e.key_id = p.key_id),
training AS (SELECT CAST(class AS DOUBLE) AS mortalityclass, CAST(good_days AS DOUBLE) AS gooddays, CAST(moderate_days AS DOUBLE) AS moderatedays, CAST(unhealthy_sensitive_days AS DOUBLE) AS unhealthysensitivedays, CAST(unhealthy_days AS DOUBLE) AS unhealthydays, CAST(very_unhealthy_days AS DOUBLE) AS veryunhealthydays, CAST(hazardous_days AS DOUBLE) AS hazardousdays, CAST(max_aqi AS DOUBLE) AS maxAQI, CAST(p90_aqi AS DOUBLE) AS ninetypercentileAQI, CAST(median_aqi AS DOUBLE) AS medianAQI, CAST(days_co AS DOUBLE) AS codays, CAST(days_no2 AS DOUBLE) AS no2days, CAST(days_ozone AS DOUBLE) AS ozonedays, CAST(days_so2 AS DOUBLE) AS so2days, CAST(days_pm25 AS DOUBLE) AS pm25days, CAST(days_pm10 AS DOUBLE) AS pm10days, key_id FROM labelled WHERE good_days IS NOT NULL AND NOT isnan(CAST(good_days AS DOUBLE)) AND moderate_days IS NOT NULL AND NOT isnan(CAST(moderate_days AS DOUBLE)) AND unhealthy_sensitive_days IS NOT NULL AND NOT isnan(CAST(unhealthy_sensitive_days AS DOUBLE)) AND unhealthy_days IS NOT NULL AND NOT isnan(CAST(unhealthy_days AS DOUBLE)) AND very_unhealthy_days IS NOT NULL AND NOT isnan(CAST(very_unhealthy_days AS DOUBLE)) AND hazardous_days IS NOT NULL AND NOT isnan(CAST(hazardous_days AS DOUBLE)) AND max_aqi IS NOT NULL AND NOT isnan(CAST(max_aqi AS DOUBLE)) AND p90_aqi IS NOT NULL AND NOT isnan(CAST(p90_aqi AS DOUBLE)) AND median_aqi IS NOT NULL AND NOT isnan(CAST(median_aqi AS DOUBLE)) AND days_co IS NOT NULL AND NOT isnan(CAST(days_co AS DOUBLE)) AND days_no2 IS NOT NULL AND NOT isnan(CAST(days_no2 AS DOUBLE)) AND days_ozone IS NOT NULL AND NOT isnan(CAST(days_ozone AS DOUBLE)) AND days_so2 IS NOT NULL AND NOT isnan(CAST(days_so2 AS DOUBLE)) AND days_pm25 IS NOT NULL AND NOT isnan(CAST(days_pm25 AS DOUBLE)) AND days_pm10 IS NOT NULL AND NOT isnan(CAST(days_pm10 AS DOUBLE)))
SELECT mortalityclass, [gooddays, moderatedays, unhealthysensitivedays, unhealthydays, veryunhealthydays, hazardousdays, maxAQI, ninetypercentileAQI, medianAQI, codays, no2days, ozonedays, so2days, pm25days, pm10days]::DOUBLE[] AS features FROM training
