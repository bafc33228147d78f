WITH typed AS (SELECT source_file, state, county, year AS year_text, year || ', ' || lower(state) || ', ' || lower(county) || ' county' AS key_id,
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
clean AS (SELECT state, county, year, days_with_aqi, good_days, moderate_days, unhealthy_sensitive_days, unhealthy_days, very_unhealthy_days, hazardous_days, max_aqi, p90_aqi, median_aqi, days_co, days_no2, days_ozone, days_so2, days_pm25, days_pm10, key_id FROM typed WHERE year_text IS DISTINCT FROM 'Year' AND NOT bad)
SELECT key_id, count(*)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT year, days_with_aqi, good_days, moderate_days, unhealthy_sensitive_days, unhealthy_days, very_unhealthy_days, hazardous_days, max_aqi, p90_aqi, median_aqi, days_co, days_no2, days_ozone, days_so2, days_pm25, days_pm10 FROM clean c2 WHERE c2.key_id = c.key_id))::BIGINT AS versions FROM clean c WHERE key_id IS NOT NULL GROUP BY key_id HAVING count(*) >= 2
