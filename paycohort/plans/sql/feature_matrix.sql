WITH seen AS (
    SELECT specialty, count(*) >= 20 AS is_frequent FROM profiles_by_year WHERE program_year = 2022 GROUP BY ALL
), indicators AS (
    SELECT specialty, 'cat__specialty_' || CASE WHEN is_frequent THEN specialty ELSE 'infrequent' END AS specialty_feature,
           (10 + rank() OVER (ORDER BY CASE WHEN is_frequent THEN specialty END NULLS LAST))::INT AS specialty_position
    FROM seen
)
SELECT covered_recipient_profile_id, program_year,
       coalesce(
           (COLUMNS('^(n_.*|.*_amount|share_.*)$') - avg(COLUMNS('^(n_.*|.*_amount|share_.*)$')) FILTER (program_year = 2022) OVER ())
               / coalesce(nullif(stddev_pop(COLUMNS('^(n_.*|.*_amount|share_.*)$')) FILTER (program_year = 2022) OVER (), 0), 1),
           0
       ) AS "z_\0",
       specialty_position, specialty_feature,
       (SELECT coalesce(max(specialty_position) + 1, 11) FROM indicators) AS n_features
FROM profiles_by_year LEFT JOIN indicators USING (specialty)
WHERE program_year IN (2022, 2023)
