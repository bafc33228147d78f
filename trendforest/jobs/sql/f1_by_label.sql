WITH s AS (SELECT DISTINCT run_id, cause_name, key_id, label, prediction, probability[2] AS score FROM holdout_predictions),
c AS (SELECT run_id, min(cause_name) AS cause_name, count_if(label = 0 AND prediction = 0)::BIGINT AS n00, count_if(label = 0 AND prediction = 1)::BIGINT AS n01,
  count_if(label = 1 AND prediction = 0)::BIGINT AS n10, count_if(label = 1 AND prediction = 1)::BIGINT AS n11, count(*)::BIGINT AS n FROM s GROUP BY run_id)
SELECT run_id, 0.0::DOUBLE AS label, (CASE WHEN (CASE WHEN n00 + n01 = 0 THEN NULL ELSE n00::DOUBLE / (n00 + n01)::DOUBLE END) IS NULL THEN NULL WHEN (CASE WHEN n00 + n10 = 0 THEN 0.0 ELSE n00::DOUBLE / (n00 + n10)::DOUBLE END) + (CASE WHEN n00 + n01 = 0 THEN NULL ELSE n00::DOUBLE / (n00 + n01)::DOUBLE END) = 0 THEN 0.0 ELSE 2.0 * (CASE WHEN n00 + n10 = 0 THEN 0.0 ELSE n00::DOUBLE / (n00 + n10)::DOUBLE END) * (CASE WHEN n00 + n01 = 0 THEN NULL ELSE n00::DOUBLE / (n00 + n01)::DOUBLE END) / ((CASE WHEN n00 + n10 = 0 THEN 0.0 ELSE n00::DOUBLE / (n00 + n10)::DOUBLE END) + (CASE WHEN n00 + n01 = 0 THEN NULL ELSE n00::DOUBLE / (n00 + n01)::DOUBLE END)) END) AS f1 FROM c UNION ALL SELECT run_id, 1.0::DOUBLE AS label, (CASE WHEN (CASE WHEN n11 + n10 = 0 THEN NULL ELSE n11::DOUBLE / (n11 + n10)::DOUBLE END) IS NULL THEN NULL WHEN (CASE WHEN n11 + n01 = 0 THEN 0.0 ELSE n11::DOUBLE / (n11 + n01)::DOUBLE END) + (CASE WHEN n11 + n10 = 0 THEN NULL ELSE n11::DOUBLE / (n11 + n10)::DOUBLE END) = 0 THEN 0.0 ELSE 2.0 * (CASE WHEN n11 + n01 = 0 THEN 0.0 ELSE n11::DOUBLE / (n11 + n01)::DOUBLE END) * (CASE WHEN n11 + n10 = 0 THEN NULL ELSE n11::DOUBLE / (n11 + n10)::DOUBLE END) / ((CASE WHEN n11 + n01 = 0 THEN 0.0 ELSE n11::DOUBLE / (n11 + n01)::DOUBLE END) + (CASE WHEN n11 + n10 = 0 THEN NULL ELSE n11::DOUBLE / (n11 + n10)::DOUBLE END)) END) AS f1 FROM c
