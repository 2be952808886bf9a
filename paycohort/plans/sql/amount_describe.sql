SELECT count(amount) AS n_amounts, avg(amount) AS mean_amount, stddev_samp(amount) AS stddev_amount, min(amount) AS min_amount,
       quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS p50,
       quantile_cont(amount, 0.75) AS p75, quantile_cont(amount, 0.99) AS p99, max(amount) AS max_amount,
       CASE WHEN n_amounts < 3 THEN NULL WHEN min_amount = max_amount THEN 0 ELSE skewness(amount) END AS skewness
FROM typed_rows
