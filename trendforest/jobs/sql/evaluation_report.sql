WITH s AS (SELECT DISTINCT run_id, cause_name, key_id, label, prediction, probability[2] AS score FROM holdout_predictions),
c AS (SELECT run_id, min(cause_name) AS cause_name, count_if(label = 0 AND prediction = 0)::BIGINT AS n00, count_if(label = 0 AND prediction = 1)::BIGINT AS n01,
  count_if(label = 1 AND prediction = 0)::BIGINT AS n10, count_if(label = 1 AND prediction = 1)::BIGINT AS n11, count(*)::BIGINT AS n FROM s GROUP BY run_id),
a AS (SELECT r.run_id, CASE WHEN r.P > 0 AND r.N > 0 THEN coalesce(u.u, 0.0) / (r.P * r.N) END AS auroc
  FROM (SELECT run_id, count_if(label = 1)::BIGINT AS P, count_if(label = 0)::BIGINT AS N FROM s GROUP BY run_id) r
  LEFT JOIN (SELECT x.run_id, sum(CASE WHEN x.score > y.score THEN 1.0 WHEN x.score = y.score THEN 0.5 ELSE 0.0 END) AS u
    FROM s x JOIN s y ON x.run_id = y.run_id AND x.label = 1 AND y.label = 0 GROUP BY x.run_id) u ON r.run_id = u.run_id)
SELECT c.run_id, 1::INTEGER AS position, 'auroc' AS metric, NULL::DOUBLE AS label, NULL::DOUBLE AS predicted, (a.auroc)::DOUBLE AS value FROM c JOIN a USING (run_id)
UNION ALL SELECT c.run_id, 2::INTEGER AS position, 'precision' AS metric, 0.0::DOUBLE AS label, NULL::DOUBLE AS predicted, ((CASE WHEN n00 + n10 = 0 THEN 0.0 ELSE n00::DOUBLE / (n00 + n10)::DOUBLE END))::DOUBLE AS value FROM c JOIN a USING (run_id)
UNION ALL SELECT c.run_id, 3::INTEGER AS position, 'precision' AS metric, 1.0::DOUBLE AS label, NULL::DOUBLE AS predicted, ((CASE WHEN n11 + n01 = 0 THEN 0.0 ELSE n11::DOUBLE / (n11 + n01)::DOUBLE END))::DOUBLE AS value FROM c JOIN a USING (run_id)
UNION ALL SELECT c.run_id, 4::INTEGER AS position, 'recall' AS metric, 0.0::DOUBLE AS label, NULL::DOUBLE AS predicted, ((CASE WHEN n00 + n01 = 0 THEN NULL ELSE n00::DOUBLE / (n00 + n01)::DOUBLE END))::DOUBLE AS value FROM c JOIN a USING (run_id)
UNION ALL SELECT c.run_id, 5::INTEGER AS position, 'recall' AS metric, 1.0::DOUBLE AS label, NULL::DOUBLE AS predicted, ((CASE WHEN n11 + n10 = 0 THEN NULL ELSE n11::DOUBLE / (n11 + n10)::DOUBLE END))::DOUBLE AS value FROM c JOIN a USING (run_id)
UNION ALL SELECT c.run_id, 6::INTEGER AS position, 'fpr' AS metric, 0.0::DOUBLE AS label, NULL::DOUBLE AS predicted, ((CASE WHEN n10 + n11 = 0 THEN NULL ELSE n10::DOUBLE / (n10 + n11)::DOUBLE END))::DOUBLE AS value FROM c JOIN a USING (run_id)
UNION ALL SELECT c.run_id, 7::INTEGER AS position, 'fpr' AS metric, 1.0::DOUBLE AS label, NULL::DOUBLE AS predicted, ((CASE WHEN n01 + n00 = 0 THEN NULL ELSE n01::DOUBLE / (n01 + n00)::DOUBLE END))::DOUBLE AS value FROM c JOIN a USING (run_id)
UNION ALL SELECT c.run_id, 8::INTEGER AS position, 'f1' AS metric, 0.0::DOUBLE AS label, NULL::DOUBLE AS predicted, ((CASE WHEN (CASE WHEN n00 + n01 = 0 THEN NULL ELSE n00::DOUBLE / (n00 + n01)::DOUBLE END) IS NULL THEN NULL WHEN (CASE WHEN n00 + n10 = 0 THEN 0.0 ELSE n00::DOUBLE / (n00 + n10)::DOUBLE END) + (CASE WHEN n00 + n01 = 0 THEN NULL ELSE n00::DOUBLE / (n00 + n01)::DOUBLE END) = 0 THEN 0.0 ELSE 2.0 * (CASE WHEN n00 + n10 = 0 THEN 0.0 ELSE n00::DOUBLE / (n00 + n10)::DOUBLE END) * (CASE WHEN n00 + n01 = 0 THEN NULL ELSE n00::DOUBLE / (n00 + n01)::DOUBLE END) / ((CASE WHEN n00 + n10 = 0 THEN 0.0 ELSE n00::DOUBLE / (n00 + n10)::DOUBLE END) + (CASE WHEN n00 + n01 = 0 THEN NULL ELSE n00::DOUBLE / (n00 + n01)::DOUBLE END)) END))::DOUBLE AS value FROM c JOIN a USING (run_id)
UNION ALL SELECT c.run_id, 9::INTEGER AS position, 'f1' AS metric, 1.0::DOUBLE AS label, NULL::DOUBLE AS predicted, ((CASE WHEN (CASE WHEN n11 + n10 = 0 THEN NULL ELSE n11::DOUBLE / (n11 + n10)::DOUBLE END) IS NULL THEN NULL WHEN (CASE WHEN n11 + n01 = 0 THEN 0.0 ELSE n11::DOUBLE / (n11 + n01)::DOUBLE END) + (CASE WHEN n11 + n10 = 0 THEN NULL ELSE n11::DOUBLE / (n11 + n10)::DOUBLE END) = 0 THEN 0.0 ELSE 2.0 * (CASE WHEN n11 + n01 = 0 THEN 0.0 ELSE n11::DOUBLE / (n11 + n01)::DOUBLE END) * (CASE WHEN n11 + n10 = 0 THEN NULL ELSE n11::DOUBLE / (n11 + n10)::DOUBLE END) / ((CASE WHEN n11 + n01 = 0 THEN 0.0 ELSE n11::DOUBLE / (n11 + n01)::DOUBLE END) + (CASE WHEN n11 + n10 = 0 THEN NULL ELSE n11::DOUBLE / (n11 + n10)::DOUBLE END)) END))::DOUBLE AS value FROM c JOIN a USING (run_id)
UNION ALL SELECT c.run_id, 10::INTEGER AS position, 'hard_auroc' AS metric, NULL::DOUBLE AS label, NULL::DOUBLE AS predicted, (((1.0 + (CASE WHEN n11 + n10 = 0 THEN NULL ELSE n11::DOUBLE / (n11 + n10)::DOUBLE END) - (CASE WHEN n01 + n00 = 0 THEN NULL ELSE n01::DOUBLE / (n01 + n00)::DOUBLE END)) / 2.0))::DOUBLE AS value FROM c JOIN a USING (run_id)
UNION ALL SELECT c.run_id, 11::INTEGER AS position, 'confusion' AS metric, 0.0::DOUBLE AS label, 0.0::DOUBLE AS predicted, (n00)::DOUBLE AS value FROM c JOIN a USING (run_id)
UNION ALL SELECT c.run_id, 12::INTEGER AS position, 'confusion' AS metric, 0.0::DOUBLE AS label, 1.0::DOUBLE AS predicted, (n01)::DOUBLE AS value FROM c JOIN a USING (run_id)
UNION ALL SELECT c.run_id, 13::INTEGER AS position, 'confusion' AS metric, 1.0::DOUBLE AS label, 0.0::DOUBLE AS predicted, (n10)::DOUBLE AS value FROM c JOIN a USING (run_id)
UNION ALL SELECT c.run_id, 14::INTEGER AS position, 'confusion' AS metric, 1.0::DOUBLE AS label, 1.0::DOUBLE AS predicted, (n11)::DOUBLE AS value FROM c JOIN a USING (run_id)
