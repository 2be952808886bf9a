SELECT nature, count(*) AS n_payments, sum(money)::DOUBLE AS total_amount, sum(money)::DOUBLE / count(*) AS mean_amount,
       round_even(1000 * count(*) / sum(count(*)) OVER (), 0) / 10 AS volume_pct,
       round_even((1000 * sum(money))::DOUBLE / nullif(sum(sum(money)) OVER (), 0), 0) / 10 AS value_pct
FROM typed_rows
WHERE nature IS NOT NULL AND money IS NOT NULL
GROUP BY nature
ORDER BY sum(money) DESC, nature
LIMIT 8
