-- Each distinct record gets a number in place of its date, which keeps spelling variants apart in later steps.
SELECT * REPLACE (dataset_year::VARCHAR AS program_year), (row_number() OVER ())::VARCHAR AS date_of_payment
FROM (SELECT DISTINCT * EXCLUDE (date_of_payment) FROM logged_records)
