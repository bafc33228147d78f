SELECT * FROM holdout_predictions WHERE label = 1.0
