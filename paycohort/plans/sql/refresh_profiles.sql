-- delivery: current_records
SELECT * FROM profiles
