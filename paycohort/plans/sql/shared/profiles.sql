SELECT * EXCLUDE (program_year) REPLACE (coalesce(retenu, 0) AS retenu) FROM profiles_by_year WHERE program_year = 2022
