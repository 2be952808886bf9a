WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY proba) + (count(*) OVER (PARTITION BY model_name, proba) - 1) / 2 AS midrank,
           avg(retained::INT) OVER (PARTITION BY model_name ORDER BY proba DESC) AS precision_here
    FROM cases
)
SELECT model_name, count(*) AS n_cases, count(*) FILTER (retained) AS n_retained, n_retained / n_cases AS prevalence,
       (avg(midrank) FILTER (retained) - (n_retained + 1) / 2) / nullif(n_cases - n_retained, 0) AS roc_auc,
       CASE WHEN roc_auc IS NOT NULL THEN 0.5::DOUBLE END AS baseline_auc,
       avg(precision_here) FILTER (retained) AS average_precision
FROM ranked
GROUP BY model_name
