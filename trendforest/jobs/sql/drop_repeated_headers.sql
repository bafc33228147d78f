SELECT * FROM air_quality_annual WHERE year IS DISTINCT FROM 'Year'
