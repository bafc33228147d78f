SELECT * FROM mortality_rates WHERE year_id BETWEEN 1980 AND 2014
