SELECT * FROM mortality_rates WHERE cause_name = 'Chronic obstructive pulmonary disease'
