-- delivery: distinct_api_records
SELECT * FROM profiles
