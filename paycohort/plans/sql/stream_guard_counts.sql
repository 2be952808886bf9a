SELECT replied_at::DATE AS reply_date, model_name, count(*) AS n_replies, count(*) FILTER (NOT is_safe) AS n_refused,
       n_refused / n_replies AS refusal_rate
FROM (SELECT DISTINCT * FROM model_replies) JOIN screen_replies USING (reply_id)
GROUP BY reply_date, model_name
