WITH s AS (SELECT DISTINCT run_id, cause_name, key_id, label, prediction, probability[2] AS score FROM holdout_predictions),
c AS (SELECT run_id, min(cause_name) AS cause_name, count_if(label = 0 AND prediction = 0)::BIGINT AS n00, count_if(label = 0 AND prediction = 1)::BIGINT AS n01,
  count_if(label = 1 AND prediction = 0)::BIGINT AS n10, count_if(label = 1 AND prediction = 1)::BIGINT AS n11, count(*)::BIGINT AS n FROM s GROUP BY run_id)
SELECT run_id, ((n00 + n11)::DOUBLE / n::DOUBLE) AS accuracy FROM c
