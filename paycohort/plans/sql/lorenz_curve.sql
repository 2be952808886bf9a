SELECT id AS covered_recipient_profile_id, place AS position, spend::DOUBLE AS total_amount, place / n AS hcp_share,
       CASE WHEN grand > 0 THEN running::DOUBLE / grand END AS cumulative_share
FROM ranked_totals
