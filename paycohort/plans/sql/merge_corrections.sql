SELECT record_id, change_id, covered_recipient_profile_id, covered_recipient_type, recipient_state,
       covered_recipient_specialty_1 AS specialty_path,
       applicable_manufacturer_or_applicable_gpo_making_payment_name AS manufacturer_name,
       total_amount_of_payment_usdollars AS amount,
       nature_of_payment_or_transfer_of_value AS nature,
       program_year, date_of_payment
FROM current_records
