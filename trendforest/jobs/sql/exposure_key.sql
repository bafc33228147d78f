SELECT source_file, state, county, year, year || ', ' || lower(state) || ', ' || lower(county) || ' county' AS key_id FROM air_quality_annual WHERE year IS DISTINCT FROM 'Year'
