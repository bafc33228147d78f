SELECT * FROM mortality_rates WHERE sex = 'Both'
