-- delivery: distinct_dateless_rows
SELECT id AS covered_recipient_profile_id, covered_recipient_type, state AS recipient_state, specialty_path,
       manufacturer AS manufacturer_name, amount, nature, program_year, specialty
FROM typed_rows
WHERE id <> ''
