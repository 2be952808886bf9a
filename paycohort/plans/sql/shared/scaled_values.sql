SELECT 'raw' AS scale, amount AS x FROM typed_rows WHERE amount IS NOT NULL
UNION ALL
SELECT 'clipped', least(amount, quantile_cont(amount, 0.99) OVER ()) FROM typed_rows WHERE amount IS NOT NULL
UNION ALL
SELECT 'log', ln(1 + amount) FROM typed_rows WHERE amount > -1
UNION ALL
SELECT 'payments', least(n, quantile_cont(n, 0.99) OVER ()) FROM payment_counts
