SELECT * FROM raw_rows
WHERE recipient_state = 'WV' AND TRY_CAST(program_year AS DOUBLE) IN (2022, 2023)
  AND regexp_full_match(program_year, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
