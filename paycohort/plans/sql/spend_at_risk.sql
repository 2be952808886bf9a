WITH cells AS (
    SELECT manufacturer, specialty, count(*) AS n_hcps, count(*) FILTER (prediction = 0) AS n_at_risk, avg(proba) AS mean_proba,
           coalesce(sum(money), 0) AS total_amount, coalesce(sum(money) FILTER (prediction = 0), 0) AS amount_at_risk
    FROM (SELECT manufacturer, id AS covered_recipient_profile_id, sum(money) AS money FROM clean_rows
          WHERE program_year = 2022 AND manufacturer IS NOT NULL GROUP BY ALL)
    JOIN profiles USING (covered_recipient_profile_id) JOIN stored_forest_scores USING (covered_recipient_profile_id)
    GROUP BY ALL
)
SELECT * REPLACE (total_amount::DOUBLE AS total_amount, amount_at_risk::DOUBLE AS amount_at_risk),
       row_number() OVER (PARTITION BY manufacturer ORDER BY amount_at_risk DESC, specialty)::INT AS priority
FROM cells
