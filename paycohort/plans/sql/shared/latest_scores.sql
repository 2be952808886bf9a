SELECT model_name, covered_recipient_profile_id AS id, proba
FROM model_scores
WHERE proba BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY model_name, id ORDER BY scored_at DESC, score_id DESC) = 1
