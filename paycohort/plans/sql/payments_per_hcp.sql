SELECT count(*) AS n_hcps, avg(n) AS mean_payments, median(n) AS median_payments, max(n) AS max_payments
FROM payment_counts
