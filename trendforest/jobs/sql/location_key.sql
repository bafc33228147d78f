WITH regions AS (SELECT source_file, arg_min(location_name, line_no) AS region FROM mortality_rates GROUP BY source_file)
SELECT DISTINCT m.source_file, m.line_no, lower(r.region) || ', ' || NULLIF(regexp_extract(lower(m.location_name), '^([^\x{9}\x{A}\x{B}\x{C}\x{D}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*)', 1), '') AS location_key FROM mortality_rates m JOIN regions r USING (source_file)
