SELECT * FROM holdout_predictions WHERE label = 1.0 UNION ALL SELECT * FROM holdout_predictions WHERE label = 0.0
