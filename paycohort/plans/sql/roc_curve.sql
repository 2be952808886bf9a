SELECT model_name, point, proba AS threshold, false_alarms / nullif(n_lost, 0) AS false_positive_rate,
       hits / nullif(n_retained, 0) AS true_positive_rate
FROM thresholds
UNION
SELECT model_name, 0, NULL, 0, 0 FROM cases
