SELECT row_number() OVER (ORDER BY run_id, key_id)::INTEGER AS position, run_id, key_id, label, prediction FROM (SELECT DISTINCT run_id, key_id, label, prediction FROM holdout_predictions) ORDER BY run_id, key_id LIMIT 1000
