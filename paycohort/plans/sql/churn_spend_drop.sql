WITH totals AS (
    SELECT id, coalesce(sum(money) FILTER (program_year = 2022), 0) AS earlier,
           coalesce(sum(money) FILTER (program_year = 2023), 0) AS later, bool_or(program_year = 2023)::INT AS retenu
    FROM clean_rows GROUP BY id HAVING bool_or(program_year = 2022)
)
SELECT id AS covered_recipient_profile_id, earlier::DOUBLE AS total_2022, later::DOUBLE AS total_2023,
       CASE WHEN earlier > 0 THEN 100 * (later - earlier)::DOUBLE / earlier END AS change_pct,
       retenu, earlier > 0 AND 2 * later < earlier AS at_risk
FROM totals
