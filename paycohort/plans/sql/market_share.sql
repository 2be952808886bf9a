SELECT *, sum(share_pct) OVER (ORDER BY position) AS cumulative_pct
FROM (
    SELECT manufacturer, (row_number() OVER (ORDER BY sum(money) DESC, manufacturer))::INT AS position,
           sum(money)::DOUBLE AS total_amount,
           round_even((1000 * sum(money))::DOUBLE / nullif(sum(sum(money)) OVER (), 0), 0) / 10 AS share_pct
    FROM typed_rows
    WHERE manufacturer IS NOT NULL AND money IS NOT NULL
    GROUP BY manufacturer
)
WHERE position <= 10
