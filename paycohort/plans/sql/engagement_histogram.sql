SELECT bin, lower_edge, upper_edge, n AS n_hcps FROM bins WHERE scale = 'payments'
