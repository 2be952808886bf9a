-- Every raw row, with what its texts mean.
SELECT covered_recipient_profile_id AS id, covered_recipient_type, recipient_state AS state, specialty_path, nature,
       manufacturer_name AS spelling, amount AS amount_text, program_year AS year_text, date_of_payment,
       regexp_replace(upper(replace(manufacturer_name, 'ß', 'SS')), '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g') AS manufacturer,
       coalesce(regexp_replace(string_split(specialty_path, '|')[1], '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g'), 'Unknown') AS specialty,
       regexp_replace(string_split(specialty_path, '|')[-1], '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g') AS leaf_specialty,
       CASE WHEN isfinite(amount_number) THEN amount_number END AS amount,
       CASE WHEN isfinite(amount_number) THEN CAST(CAST(amount_number AS VARCHAR) AS DECIMAL(30, 10)) END AS money,
       CASE WHEN year_number = floor(year_number) THEN TRY_CAST(year_number AS BIGINT) END AS program_year,
       CAST(CASE
           WHEN contains(date_of_payment, '0000') THEN NULL
           WHEN regexp_full_match(date_of_payment, '\d\d?/\d\d?/\d{4}') THEN try_strptime(date_of_payment, '%m/%d/%Y')
           WHEN regexp_full_match(date_of_payment, '\d{4}-\d\d-\d\d') THEN try_strptime(date_of_payment, '%Y-%m-%d')
       END AS DATE) AS paid_on
FROM (
    SELECT *,
           TRY_CAST(regexp_extract(amount, '^[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*$') AS DOUBLE) AS amount_number,
           TRY_CAST(regexp_extract(program_year, '^[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*$') AS DOUBLE) AS year_number
    FROM raw_rows
)
