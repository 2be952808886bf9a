WITH payers AS (
    SELECT manufacturer FROM typed_rows WHERE manufacturer IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 8
), leaves AS (
    SELECT leaf_specialty FROM typed_rows WHERE leaf_specialty <> '' GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 8
), grid AS (
    SELECT manufacturer, unnest((SELECT list(leaf_specialty) FROM leaves)) AS leaf_specialty FROM payers
)
SELECT manufacturer, leaf_specialty, count(spelling) AS n_payments
FROM grid LEFT JOIN typed_rows USING (manufacturer, leaf_specialty)
GROUP BY ALL
