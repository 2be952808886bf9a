SELECT id AS covered_recipient_profile_id,
       CASE WHEN min(program_year) = 2023 THEN 'new' WHEN max(program_year) = 2022 THEN 'lost' ELSE 'retained' END AS status
FROM typed_rows
WHERE id IS NOT NULL AND program_year IN (2022, 2023)
GROUP BY id
