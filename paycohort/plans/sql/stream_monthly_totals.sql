-- delivery: current_records
SELECT * EXCLUDE (is_peak) FROM monthly_seasonality
