SELECT DISTINCT * FROM mortality_rates
