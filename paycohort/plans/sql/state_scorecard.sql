WITH members AS (
    SELECT state, id, count(*) AS n, sum(money) AS spend, count(DISTINCT manufacturer) AS n_manufacturers,
           state IN (SELECT state FROM clean_rows WHERE program_year = 2023 AND id = paid.id AND state IS NOT NULL) AS stayed,
           id IN (SELECT id FROM clean_rows WHERE program_year = 2023 AND state IS NOT NULL) AS paid_again
    FROM clean_rows AS paid WHERE program_year = 2022 AND state IS NOT NULL GROUP BY state, id
)
SELECT state, count(*) AS n_hcps, count(*) FILTER (stayed) AS n_retained, n_retained / n_hcps AS retention_rate,
       count(*) FILTER (paid_again AND NOT stayed) AS n_moved, coalesce(sum(spend), 0)::DOUBLE AS total_spend,
       avg(n) AS mean_payments, count(*) FILTER (n_manufacturers = 1) AS n_exclusive
FROM members
GROUP BY state
