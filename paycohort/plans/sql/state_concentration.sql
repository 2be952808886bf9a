WITH hcps AS (
    SELECT state, program_year, spend, row_number() OVER by_spend AS place, sum(spend) OVER by_spend AS running,
           count(*) OVER (PARTITION BY state, program_year) AS n, sum(spend) OVER (PARTITION BY state, program_year) AS grand
    FROM (SELECT state, program_year, id, coalesce(sum(money), 0) AS spend FROM clean_rows GROUP BY ALL)
    WINDOW by_spend AS (PARTITION BY state, program_year ORDER BY spend DESC, id)
), payers AS (
    SELECT state, program_year, list_sum(list(spend ORDER BY spend DESC)[:5]) AS five_largest
    FROM (SELECT state, program_year, manufacturer, coalesce(sum(money), 0) AS spend FROM clean_rows GROUP BY ALL)
    WHERE manufacturer IS NOT NULL
    GROUP BY ALL
)
SELECT state, program_year, count(*) AS n_hcps, grand::DOUBLE AS total_amount,
       CASE WHEN grand > 0 THEN 100 * avg((5 * running <= 4 * grand)::INT) END AS hcp_pct_for_80,
       CASE WHEN grand > 0 THEN 100 * sum(spend * (place <= n // 10)::INT)::DOUBLE / grand END AS top_decile_pct,
       CASE WHEN grand > 0 THEN 100 * coalesce(five_largest, 0)::DOUBLE / grand END AS top5_manufacturer_pct
FROM hcps LEFT JOIN payers USING (state, program_year)
WHERE state IS NOT NULL AND program_year IS NOT NULL
GROUP BY state, program_year, grand, five_largest
