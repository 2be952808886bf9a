WITH members AS (
    SELECT manufacturer, id, sum(money) AS spend, count(*) OVER (PARTITION BY id) AS n_manufacturers,
           EXISTS (FROM clean_rows WHERE program_year = 2023 AND id = paid.id AND manufacturer = paid.manufacturer) AS kept,
           id IN (SELECT id FROM clean_rows WHERE program_year = 2023) AS paid_again
    FROM clean_rows AS paid WHERE program_year = 2022 AND manufacturer IS NOT NULL GROUP BY manufacturer, id
)
SELECT manufacturer, count(*) AS n_hcps, count(*) FILTER (kept) AS n_kept,
       count(*) FILTER (paid_again AND NOT kept) AS n_switched, count(*) FILTER (NOT paid_again) AS n_lost,
       n_kept / n_hcps AS retention_rate, count(*) FILTER (n_manufacturers = 1) AS n_exclusive,
       coalesce(sum(spend), 0)::DOUBLE AS total_amount
FROM members
GROUP BY manufacturer
