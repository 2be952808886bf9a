SELECT id, id IN (SELECT id FROM typed_rows WHERE program_year = 2023 AND id IS NOT NULL) AS retained,
       count(DISTINCT manufacturer) AS n_manufacturers
FROM typed_rows
WHERE program_year = 2022 AND id IS NOT NULL
GROUP BY id
