SELECT covered_recipient_type, count(*) - count(id) AS n_null_id, count(id) AS n_with_id, count(*) FILTER (id = '') AS n_empty_id
FROM typed_rows
GROUP BY ALL
