SELECT id AS covered_recipient_profile_id, count(DISTINCT specialty_path) AS n_paths, count(DISTINCT specialty) AS n_specialties,
       first(specialty ORDER BY n DESC, specialty) AS dominant_specialty
FROM (SELECT *, count(*) OVER (PARTITION BY id, specialty) AS n FROM typed_rows WHERE id IS NOT NULL AND specialty_path IS NOT NULL)
GROUP BY ALL
HAVING n_paths > 1
