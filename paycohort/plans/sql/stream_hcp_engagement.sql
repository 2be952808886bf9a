SELECT id AS covered_recipient_profile_id, count(*) AS n_payments, coalesce(sum(money), 0)::DOUBLE AS total_amount,
       count(DISTINCT manufacturer) AS n_manufacturers, max(paid_on) AS last_payment_date,
       (id IN (SELECT id FROM clean_rows WHERE program_year = 2023))::INT AS retenu
FROM clean_rows
WHERE program_year = 2022
GROUP BY id
