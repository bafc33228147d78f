SELECT source_file, line_no, measure_id, measure_name, location_id, location_name, fips, cause_id, cause_name, sex_id, sex, age_id, age_name, year_id, metric, mx, upper, lower FROM mortality_rates WHERE year_id IS DISTINCT FROM 1980
UNION ALL
SELECT source_file, line_no, measure_id, measure_name, location_id, location_name, fips, cause_id, cause_name, sex_id, sex, age_id, age_name, year_id, metric, mx, NULL::DOUBLE AS upper, NULL::DOUBLE AS lower FROM mortality_rates WHERE year_id = 1980
