SELECT column_name, count(*) - count(cell) AS n_null, count(*) FILTER (cell IN ('', 'nan')) AS n_blank,
       round_even(1000 * (n_null + n_blank) / nullif(count(*), 0), 0) / 10 AS missing_pct
FROM payments_raw UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT column_name, 0, 0, NULL FROM (DESCRIBE payments_raw) WHERE NOT EXISTS (FROM payments_raw)
