WITH regions AS (SELECT source_file, arg_min(location_name, line_no) AS region FROM mortality_rates GROUP BY source_file)
SELECT DISTINCT m.source_file, m.line_no, m.location_id, m.location_name, r.region FROM mortality_rates m JOIN regions r USING (source_file)
