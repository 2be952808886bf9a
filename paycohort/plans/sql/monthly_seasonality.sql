SELECT program_year, month(paid_on)::INT AS month, count(*) AS n_payments, coalesce(sum(money), 0)::DOUBLE AS total_amount,
       row_number() OVER (ORDER BY count(*) DESC, program_year, month(paid_on)) = 1 AS is_peak
FROM typed_rows
WHERE program_year IS NOT NULL AND paid_on IS NOT NULL
GROUP BY program_year, month(paid_on)
