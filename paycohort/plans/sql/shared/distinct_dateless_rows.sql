SELECT DISTINCT * REPLACE ('' AS date_of_payment) FROM payments_raw
