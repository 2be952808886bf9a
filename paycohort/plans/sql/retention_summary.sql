SELECT count(*) AS n_cohort, count(*) FILTER (retained) AS n_retained, count(*) FILTER (NOT retained) AS n_lost,
       coalesce(avg(retained::INT), 0) AS retention_rate
FROM cohort
