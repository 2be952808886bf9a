SELECT column_name, text, count(*) AS n_rows
FROM (
    SELECT 'amount' AS column_name, amount_text AS text FROM typed_rows WHERE amount IS NULL
    UNION ALL SELECT 'program_year', year_text FROM typed_rows WHERE program_year IS NULL
    UNION ALL SELECT 'date_of_payment', date_of_payment FROM typed_rows WHERE paid_on IS NULL
)
WHERE text IS NOT NULL
GROUP BY ALL
