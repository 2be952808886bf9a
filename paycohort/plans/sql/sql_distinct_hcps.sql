SELECT count(DISTINCT id) AS n_hcps FROM clean_rows WHERE program_year = 2023
