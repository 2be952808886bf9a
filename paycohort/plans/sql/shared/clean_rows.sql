SELECT DISTINCT * EXCLUDE (spelling, amount_text, year_text) FROM typed_rows WHERE id <> ''
