SELECT id, spend, row_number() OVER by_spend AS place, sum(spend) OVER by_spend AS running,
       count(*) OVER () AS n, sum(spend) OVER () AS grand
FROM (SELECT id, coalesce(sum(money), 0) AS spend FROM typed_rows WHERE id IS NOT NULL GROUP BY id)
WINDOW by_spend AS (ORDER BY spend DESC, id)
