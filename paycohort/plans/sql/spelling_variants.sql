SELECT manufacturer, count(DISTINCT spelling) AS n_spellings, count(*) AS n_payments
FROM typed_rows
GROUP BY ALL
HAVING n_spellings > 1
