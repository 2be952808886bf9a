SELECT model_name, point, proba AS threshold, hits / nullif(n_retained, 0) AS recall, hits / (hits + false_alarms) AS precision
FROM thresholds
UNION
SELECT model_name, 0, NULL, 0, 1 FROM cases
