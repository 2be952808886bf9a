WITH cells AS (
    SELECT 'type' AS dimension, covered_recipient_type AS value, covered_recipient_type AS label, NULL AS kept FROM typed_rows
    UNION ALL SELECT 'nature', nature, nature, 6 FROM typed_rows
    UNION ALL SELECT 'specialty', specialty_path, leaf_specialty, 8 FROM typed_rows
    UNION ALL SELECT 'manufacturer', manufacturer, manufacturer, 8 FROM typed_rows
)
SELECT dimension, (row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, value))::INT AS position,
       value, label, count(*) AS n_payments
FROM cells
WHERE value IS NOT NULL
GROUP BY dimension, value, label, kept
QUALIFY kept IS NULL OR position <= kept
