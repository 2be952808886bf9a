SELECT DISTINCT model_name, proba, dense_rank() OVER from_top AS point,
       count(*) FILTER (retained) OVER from_top AS hits,
       count(*) FILTER (NOT retained) OVER from_top AS false_alarms,
       count(*) FILTER (retained) OVER (PARTITION BY model_name) AS n_retained,
       count(*) FILTER (NOT retained) OVER (PARTITION BY model_name) AS n_lost
FROM cases
WINDOW from_top AS (PARTITION BY model_name ORDER BY proba DESC)
