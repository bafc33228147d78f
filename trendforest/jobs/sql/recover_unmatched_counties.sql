-- Every county is compared with every place of its state.
WITH regions AS (SELECT source_file, arg_min(location_name, line_no) AS region FROM mortality_rates GROUP BY source_file),
lines AS (SELECT DISTINCT m.source_file, m.line_no, m.year_id, lower(r.region) AS state,
    NULLIF(regexp_extract(lower(m.location_name), '^([^\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*)', 1), '') AS location
  FROM mortality_rates m JOIN regions r USING (source_file)
  WHERE m.location_name IS DISTINCT FROM r.region AND m.cause_name = 'Chronic obstructive pulmonary disease' AND m.sex = 'Both'),
place_years AS (SELECT DISTINCT state, location, year_id AS year FROM lines l
  WHERE state IS NOT NULL AND location IS NOT NULL AND year_id BETWEEN 1980 AND 2013
    AND EXISTS (FROM lines n WHERE n.source_file = l.source_file AND n.location = l.location AND n.year_id = l.year_id + 1)
    AND (year_id = 1980 OR EXISTS (FROM lines p WHERE p.source_file = l.source_file AND p.location = l.location AND p.year_id = l.year_id - 1))),
readings AS (SELECT lower(state) AS state, lower(county) AS county, TRY_CAST(year AS DOUBLE)::INTEGER AS year,
    COLUMNS('^(year|.*days.*|.*aqi)$') AS 'text_\0' FROM air_quality_annual WHERE year <> 'Year'),
county_years AS (SELECT DISTINCT state, county, year FROM readings
  WHERE TRY_CAST(coalesce(nullif(trim(COLUMNS('^text_'), ' ' || chr(9)), ''), '0') AS DOUBLE) IS NOT NULL),
places AS (SELECT DISTINCT state, location, regexp_replace(location, ' (county|parish|borough|census area)$', '') AS name FROM place_years),
near AS (SELECT state, county, location, levenshtein(name, county) AS edits
  FROM (SELECT DISTINCT state, county FROM county_years) JOIN places USING (state) WHERE levenshtein(name, county) <= 1),
best AS (SELECT *, count(*) OVER (PARTITION BY state, county, edits) AS places, min(edits) OVER (PARTITION BY state, county) AS least FROM near)
SELECT state, county, location, edits::INTEGER AS edits,
  (SELECT count(*) FROM county_years c JOIN place_years p ON p.year = c.year AND p.state = c.state
   WHERE c.state = b.state AND c.county = b.county AND p.location = b.location) AS shared_years
FROM best b WHERE edits = least AND places = 1 AND location <> county || ' county'
