SELECT (row_number() OVER (ORDER BY sum(money) DESC NULLS LAST, manufacturer NULLS LAST))::INT AS position,
       manufacturer AS laboratoire, sum(money)::DOUBLE AS total_amount
FROM clean_rows
GROUP BY manufacturer
QUALIFY position <= 5
