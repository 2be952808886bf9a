SELECT count(*) AS n FROM typed_rows WHERE id IS NOT NULL GROUP BY id
