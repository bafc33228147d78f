WITH s AS (SELECT DISTINCT run_id, cause_name, key_id, label, prediction, probability[2] AS score FROM holdout_predictions),
c AS (SELECT run_id, min(cause_name) AS cause_name, count_if(label = 0 AND prediction = 0)::BIGINT AS n00, count_if(label = 0 AND prediction = 1)::BIGINT AS n01,
  count_if(label = 1 AND prediction = 0)::BIGINT AS n10, count_if(label = 1 AND prediction = 1)::BIGINT AS n11, count(*)::BIGINT AS n FROM s GROUP BY run_id),
a AS (SELECT r.run_id, CASE WHEN r.P > 0 AND r.N > 0 THEN coalesce(u.u, 0.0) / (r.P * r.N) END AS auroc
  FROM (SELECT run_id, count_if(label = 1)::BIGINT AS P, count_if(label = 0)::BIGINT AS N FROM s GROUP BY run_id) r
  LEFT JOIN (SELECT x.run_id, sum(CASE WHEN x.score > y.score THEN 1.0 WHEN x.score = y.score THEN 0.5 ELSE 0.0 END) AS u
    FROM s x JOIN s y ON x.run_id = y.run_id AND x.label = 1 AND y.label = 0 GROUP BY x.run_id) u ON r.run_id = u.run_id),
pos AS (SELECT run_id, count_if(label = 1)::BIGINT AS positives FROM s GROUP BY run_id)
SELECT c.run_id, c.cause_name, c.n AS rows, pos.positives, a.auroc, ((1.0 + (CASE WHEN n11 + n10 = 0 THEN NULL ELSE n11::DOUBLE / (n11 + n10)::DOUBLE END) - (CASE WHEN n01 + n00 = 0 THEN NULL ELSE n01::DOUBLE / (n01 + n00)::DOUBLE END)) / 2.0) AS hard_auroc, ((n00 + n11)::DOUBLE / n::DOUBLE) AS accuracy, (CASE WHEN n11 + n01 = 0 THEN 0.0 ELSE n11::DOUBLE / (n11 + n01)::DOUBLE END) AS precision_1, (CASE WHEN n11 + n10 = 0 THEN NULL ELSE n11::DOUBLE / (n11 + n10)::DOUBLE END) AS recall_1, (CASE WHEN (CASE WHEN n11 + n10 = 0 THEN NULL ELSE n11::DOUBLE / (n11 + n10)::DOUBLE END) IS NULL THEN NULL WHEN (CASE WHEN n11 + n01 = 0 THEN 0.0 ELSE n11::DOUBLE / (n11 + n01)::DOUBLE END) + (CASE WHEN n11 + n10 = 0 THEN NULL ELSE n11::DOUBLE / (n11 + n10)::DOUBLE END) = 0 THEN 0.0 ELSE 2.0 * (CASE WHEN n11 + n01 = 0 THEN 0.0 ELSE n11::DOUBLE / (n11 + n01)::DOUBLE END) * (CASE WHEN n11 + n10 = 0 THEN NULL ELSE n11::DOUBLE / (n11 + n10)::DOUBLE END) / ((CASE WHEN n11 + n01 = 0 THEN 0.0 ELSE n11::DOUBLE / (n11 + n01)::DOUBLE END) + (CASE WHEN n11 + n10 = 0 THEN NULL ELSE n11::DOUBLE / (n11 + n10)::DOUBLE END)) END) AS f1_1
FROM c JOIN a USING (run_id) JOIN pos USING (run_id)
