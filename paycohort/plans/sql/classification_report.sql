WITH classes AS (
    SELECT model_name, CASE WHEN class THEN 'retained' ELSE 'lost' END AS row_label,
           count(*) FILTER (retained = class) AS support, count(*) FILTER (predicted = class) AS n_predicted,
           count(*) FILTER (retained = class AND predicted = class) AS n_correct,
           coalesce(n_correct / nullif(n_predicted, 0), 0) AS p, coalesce(n_correct / nullif(support, 0), 0) AS recall,
           coalesce(2 * p * recall / nullif(p + recall, 0), 0) AS f1, avg((retained = predicted)::INT) AS accuracy
    FROM (SELECT *, proba >= 0.5 AS predicted, unnest([false, true]) AS class FROM cases)
    GROUP BY model_name, class
)
SELECT * RENAME (p AS precision) FROM classes
UNION ALL
SELECT model_name, 'macro', sum(support)::BIGINT, sum(n_predicted)::BIGINT, sum(n_correct)::BIGINT,
       avg(p), avg(recall), avg(f1), accuracy
FROM classes GROUP BY ALL
UNION ALL
SELECT model_name, 'weighted', sum(support)::BIGINT, sum(n_predicted)::BIGINT, sum(n_correct)::BIGINT,
       weighted_avg(p, support), weighted_avg(recall, support), weighted_avg(f1, support), accuracy
FROM classes GROUP BY ALL
