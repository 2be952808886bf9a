SELECT * FROM payments_raw
