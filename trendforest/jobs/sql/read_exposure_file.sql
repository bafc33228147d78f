SELECT * FROM air_quality_annual
