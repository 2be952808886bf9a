SELECT dataset_year,
       record ->> 'covered_recipient_profile_id' AS covered_recipient_profile_id,
       record ->> 'covered_recipient_type' AS covered_recipient_type,
       record ->> 'recipient_state' AS recipient_state,
       record ->> 'covered_recipient_specialty_1' AS covered_recipient_specialty_1,
       record ->> 'applicable_manufacturer_or_applicable_gpo_making_payment_name' AS applicable_manufacturer_or_applicable_gpo_making_payment_name,
       record ->> 'total_amount_of_payment_usdollars' AS total_amount_of_payment_usdollars,
       record ->> 'nature_of_payment_or_transfer_of_value' AS nature_of_payment_or_transfer_of_value,
       record ->> 'program_year' AS program_year,
       record ->> 'date_of_payment' AS date_of_payment
FROM (SELECT dataset_year, unnest(json_extract(reply, '$.results[*]')) AS record FROM chained_pages)
