WITH s AS (SELECT DISTINCT run_id, cause_name, key_id, label, prediction, probability[2] AS score FROM holdout_predictions),
g AS (SELECT run_id, score, count_if(label = 1)::BIGINT AS pos, count_if(label = 0)::BIGINT AS neg FROM s GROUP BY run_id, score),
t AS (SELECT run_id, sum(pos) AS P, sum(neg) AS N, count(*) AS k FROM g GROUP BY run_id HAVING sum(pos) > 0 AND sum(neg) > 0),
cum AS (SELECT run_id, score, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn, row_number() OVER w AS pt FROM g
  WINDOW w AS (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT run_id, 0::INTEGER AS point, NULL::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr FROM t
UNION ALL SELECT cum.run_id, pt::INTEGER, score, cn::DOUBLE / N::DOUBLE, cp::DOUBLE / P::DOUBLE FROM cum JOIN t USING (run_id)
UNION ALL SELECT run_id, (k + 1)::INTEGER, NULL::DOUBLE, 1.0::DOUBLE, 1.0::DOUBLE FROM t
