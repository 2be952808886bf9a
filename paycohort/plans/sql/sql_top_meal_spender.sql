SELECT manufacturer AS laboratoire, sum(money)::DOUBLE AS total_amount
FROM clean_rows
WHERE nature = 'Food and Beverage'
GROUP BY manufacturer
ORDER BY sum(money) DESC NULLS LAST, manufacturer NULLS LAST
LIMIT 1
