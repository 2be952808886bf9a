SELECT count(*) AS n_hcps, avg(retenu) AS retention_rate,
       (SELECT coalesce(sum(money), 0)::DOUBLE FROM clean_rows WHERE program_year = 2022) AS total_spend,
       avg(n_payments) AS mean_payments
FROM profiles
