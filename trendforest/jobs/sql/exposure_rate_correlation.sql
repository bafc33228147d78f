WITH regions AS (SELECT source_file, arg_min(location_name, line_no) AS region FROM mortality_rates GROUP BY source_file),
f AS (SELECT m.source_file, m.line_no, m.cause_name, m.year_id, CASE WHEN isnan(m.mx) THEN NULL ELSE m.mx END AS mx,
    lower(r.region) || ', ' || NULLIF(regexp_extract(lower(m.location_name), '^([^\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*)', 1), '') AS place
  FROM (SELECT DISTINCT * FROM mortality_rates) m JOIN regions r USING (source_file)
  WHERE m.location_name IS DISTINCT FROM r.region AND m.sex = 'Both' AND m.year_id BETWEEN 1980 AND 2014),
panel AS (SELECT l.cause_name, l.year_id || ', ' || l.place AS key_id, n.mx - l.mx AS change
  FROM f l JOIN f n ON n.source_file = l.source_file AND n.place = l.place AND n.cause_name = l.cause_name AND n.year_id = l.year_id + 1
  LEFT JOIN f p ON p.source_file = l.source_file AND p.place = l.place AND p.cause_name = l.cause_name AND p.year_id = l.year_id - 1 AND l.year_id > 1980
  WHERE l.year_id < 2014 AND (l.year_id = 1980 OR p.line_no IS NOT NULL)),
readings AS (SELECT year || ', ' || lower(state) || ', ' || lower(county) || ' county' AS key_id,
    TRY_CAST(trim(COLUMNS('^(year|.*days.*|.*aqi)$'), ' ' || chr(9)) AS DOUBLE),
    COLUMNS('^(year|.*days.*|.*aqi)$') AS 'text_\0' FROM air_quality_annual WHERE year <> 'Year'),
clean AS (SELECT * FROM readings WHERE TRY_CAST(coalesce(nullif(trim(COLUMNS('^text_'), ' ' || chr(9)), ''), '0') AS DOUBLE) IS NOT NULL),
used AS (SELECT row_number() OVER () AS id, cause_name, change, clean.* EXCLUDE (key_id) FROM clean JOIN panel USING (key_id) WHERE change IS NOT NULL
  AND good_days IS NOT NULL AND moderate_days IS NOT NULL AND unhealthy_sensitive_days IS NOT NULL AND unhealthy_days IS NOT NULL AND very_unhealthy_days IS NOT NULL AND hazardous_days IS NOT NULL AND max_aqi IS NOT NULL AND p90_aqi IS NOT NULL AND median_aqi IS NOT NULL AND days_co IS NOT NULL AND days_no2 IS NOT NULL AND days_ozone IS NOT NULL AND days_so2 IS NOT NULL AND days_pm25 IS NOT NULL AND days_pm10 IS NOT NULL),
long AS (UNPIVOT (SELECT id, cause_name, change, good_days AS gooddays, moderate_days AS moderatedays, unhealthy_sensitive_days AS unhealthysensitivedays, unhealthy_days AS unhealthydays, very_unhealthy_days AS veryunhealthydays, hazardous_days AS hazardousdays, max_aqi AS maxAQI, p90_aqi AS ninetypercentileAQI, median_aqi AS medianAQI, days_co AS codays, days_no2 AS no2days, days_ozone AS ozonedays, days_so2 AS so2days, days_pm25 AS pm25days, days_pm10 AS pm10days FROM used) ON COLUMNS(* EXCLUDE (id, cause_name, change)) INTO NAME feature VALUE value),
ranked AS (SELECT cause_name, feature,
    rank() OVER (PARTITION BY cause_name, feature ORDER BY value) + (count(*) OVER (PARTITION BY cause_name, feature, value) - 1) / 2.0 AS x,
    rank() OVER (PARTITION BY cause_name, feature ORDER BY change) + (count(*) OVER (PARTITION BY cause_name, feature, change) - 1) / 2.0 AS y FROM long)
SELECT cause_name, feature, count(*) AS rows, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM ranked GROUP BY cause_name, feature
