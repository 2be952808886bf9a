SELECT leaf_specialty, count(*) AS n_payments, sum(money)::DOUBLE AS total_amount,
       (rank() OVER (ORDER BY count(*) DESC))::INT AS volume_rank, (rank() OVER (ORDER BY sum(money) DESC))::INT AS value_rank
FROM typed_rows
WHERE money IS NOT NULL AND leaf_specialty <> ''
GROUP BY leaf_specialty
