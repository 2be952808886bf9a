SELECT count(*) AS n_raw,
       count(*) FILTER (id IS NULL OR id = '') AS n_no_id,
       count(*) FILTER (id <> '' AND specialty <> coalesce(specialty_path, 'Unknown')) AS n_specialty_changed,
       count(*) FILTER (id <> '' AND manufacturer <> spelling) AS n_name_changed,
       count(*) FILTER (id <> '') - (SELECT count(*) FROM clean_rows) AS n_duplicates,
       (SELECT count(*) FROM clean_rows) AS n_clean,
       (SELECT count(DISTINCT id) FROM clean_rows) AS n_hcps
FROM typed_rows
