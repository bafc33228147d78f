-- Numbers are text; a row with text that is no number is set aside.
WITH typed AS (SELECT state, county, year || ', ' || lower(state) || ', ' || lower(county) || ' county' AS key_id, released_at, entry_id,
    TRY_CAST(nullif(trim(COLUMNS('^(year|.*days.*|.*aqi)$'), ' ' || chr(9)), '') AS DOUBLE),
    COLUMNS('^(year|.*days.*|.*aqi)$') AS 'text_\0'
  FROM (SELECT DISTINCT ON (entry_id) * FROM air_quality_releases) WHERE year <> 'Year'),
clean AS (SELECT * FROM typed WHERE (year IS NOT NULL OR trim(coalesce(text_year, ''), ' ' || chr(9)) = '') AND (days_with_aqi IS NOT NULL OR trim(coalesce(text_days_with_aqi, ''), ' ' || chr(9)) = '') AND (good_days IS NOT NULL OR trim(coalesce(text_good_days, ''), ' ' || chr(9)) = '') AND (moderate_days IS NOT NULL OR trim(coalesce(text_moderate_days, ''), ' ' || chr(9)) = '') AND (unhealthy_sensitive_days IS NOT NULL OR trim(coalesce(text_unhealthy_sensitive_days, ''), ' ' || chr(9)) = '') AND (unhealthy_days IS NOT NULL OR trim(coalesce(text_unhealthy_days, ''), ' ' || chr(9)) = '') AND (very_unhealthy_days IS NOT NULL OR trim(coalesce(text_very_unhealthy_days, ''), ' ' || chr(9)) = '') AND (hazardous_days IS NOT NULL OR trim(coalesce(text_hazardous_days, ''), ' ' || chr(9)) = '') AND (max_aqi IS NOT NULL OR trim(coalesce(text_max_aqi, ''), ' ' || chr(9)) = '') AND (p90_aqi IS NOT NULL OR trim(coalesce(text_p90_aqi, ''), ' ' || chr(9)) = '') AND (median_aqi IS NOT NULL OR trim(coalesce(text_median_aqi, ''), ' ' || chr(9)) = '') AND (days_co IS NOT NULL OR trim(coalesce(text_days_co, ''), ' ' || chr(9)) = '') AND (days_no2 IS NOT NULL OR trim(coalesce(text_days_no2, ''), ' ' || chr(9)) = '') AND (days_ozone IS NOT NULL OR trim(coalesce(text_days_ozone, ''), ' ' || chr(9)) = '') AND (days_so2 IS NOT NULL OR trim(coalesce(text_days_so2, ''), ' ' || chr(9)) = '') AND (days_pm25 IS NOT NULL OR trim(coalesce(text_days_pm25, ''), ' ' || chr(9)) = '') AND (days_pm10 IS NOT NULL OR trim(coalesce(text_days_pm10, ''), ' ' || chr(9)) = '')),
told AS (SELECT DISTINCT ON (key_id, released_at) * FROM clean ORDER BY key_id, released_at, entry_id DESC),
marked AS (SELECT *, ROW(days_with_aqi, good_days, moderate_days, unhealthy_sensitive_days, unhealthy_days, very_unhealthy_days, hazardous_days, max_aqi, p90_aqi, median_aqi, days_co, days_no2, days_ozone, days_so2, days_pm25, days_pm10) AS numbers, lag(numbers) OVER w AS before, row_number() OVER w AS n
  FROM told WINDOW w AS (PARTITION BY key_id ORDER BY released_at)),
begun AS (SELECT * FROM marked WHERE n = 1 OR numbers IS DISTINCT FROM before)
SELECT state, county, year::INTEGER AS year, days_with_aqi::INTEGER AS days_with_aqi, good_days::INTEGER AS good_days, moderate_days::INTEGER AS moderate_days, unhealthy_sensitive_days::INTEGER AS unhealthy_sensitive_days, unhealthy_days::INTEGER AS unhealthy_days, very_unhealthy_days::INTEGER AS very_unhealthy_days, hazardous_days::INTEGER AS hazardous_days, max_aqi, p90_aqi, median_aqi, days_co::INTEGER AS days_co, days_no2::INTEGER AS days_no2, days_ozone::INTEGER AS days_ozone, days_so2::INTEGER AS days_so2, days_pm25::INTEGER AS days_pm25, days_pm10::INTEGER AS days_pm10, key_id,
  released_at AS valid_from, lead(released_at) OVER (PARTITION BY key_id ORDER BY released_at) AS valid_to
FROM begun
