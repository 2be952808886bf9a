WITH ranked AS (
    SELECT model_name, specialty, retenu,
           rank() OVER (PARTITION BY model_name, specialty ORDER BY proba)
               + (count(*) OVER (PARTITION BY model_name, specialty, proba) - 1) / 2 AS midrank
    FROM latest_scores JOIN profiles ON id = covered_recipient_profile_id
)
SELECT model_name, specialty, count(*) AS n_hcps, avg(retenu) AS retention_rate,
       (avg(midrank) FILTER (retenu = 1) - (sum(retenu) + 1) / 2) / nullif(sum(1 - retenu), 0) AS roc_auc
FROM ranked
GROUP BY model_name, specialty
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY count(*) DESC, specialty) <= 6 AND n_hcps >= 50 AND roc_auc IS NOT NULL
