-- delivery: logged_records
SELECT * FROM raw_rows
