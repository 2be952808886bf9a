SELECT scale, bin, lower_edge, upper_edge, n AS n_payments FROM bins WHERE scale <> 'payments'
