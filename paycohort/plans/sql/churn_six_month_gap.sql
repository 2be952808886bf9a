WITH spells AS (
    SELECT id, paid_on, (paid_on + INTERVAL 6 MONTH)::DATE AS churn_date,
           lead(paid_on) OVER (PARTITION BY id ORDER BY paid_on) AS next_payment_date,
           coalesce(next_payment_date, max(paid_on) OVER ()) AS ends_on
    FROM (SELECT DISTINCT id, paid_on FROM clean_rows WHERE paid_on IS NOT NULL)
)
SELECT id AS covered_recipient_profile_id, paid_on AS last_payment_date, churn_date, next_payment_date,
       (ends_on - paid_on)::INT AS gap_days
FROM spells
WHERE ends_on > churn_date
