SELECT program_year, cleaning, count(*) AS n_payments, coalesce(sum(money), 0)::DOUBLE AS total_amount
FROM (
    SELECT 'standard' AS cleaning, * FROM clean_rows
    UNION ALL BY NAME
    SELECT DISTINCT 'dedup_first' AS cleaning, * EXCLUDE (date_of_payment, paid_on) FROM typed_rows WHERE id <> ''
)
GROUP BY ALL
