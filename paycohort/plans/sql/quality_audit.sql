WITH years AS (
    SELECT program_year, count(*) AS n_rows, count(DISTINCT id) AS n_hcps,
           count(*) - count(amount) AS n_missing_amounts, coalesce(sum(money), 0)::DOUBLE AS total_amount
    FROM clean_rows WHERE program_year IS NOT NULL GROUP BY ALL
), commonest AS (
    SELECT program_year, list(nature ORDER BY n DESC, nature) AS natures, list(n ORDER BY n DESC) AS sizes
    FROM (SELECT program_year, nature, count(*) AS n FROM clean_rows WHERE nature IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT years.*, natures[1] AS nature_1, sizes[1] AS n_nature_1, natures[2] AS nature_2, sizes[2] AS n_nature_2,
       natures[3] AS nature_3, sizes[3] AS n_nature_3
FROM years LEFT JOIN commonest USING (program_year)
