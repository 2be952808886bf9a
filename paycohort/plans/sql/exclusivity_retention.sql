SELECT n_manufacturers = 1 AS is_exclusive, count(*) AS n_hcps, 100 * count(*) / sum(count(*)) OVER () AS hcp_pct,
       count(*) FILTER (retained) AS n_retained, avg(retained::INT) AS retention_rate
FROM cohort
GROUP BY is_exclusive
