SELECT *, count(*) OVER (PARTITION BY raw_rows) AS n_copies FROM raw_rows QUALIFY n_copies > 1
