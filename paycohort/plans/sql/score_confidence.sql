SELECT model_name, covered_recipient_profile_id, specialty, proba, roc_auc AS specialty_auc,
       coalesce(roc_auc < 0.7, true) AS low_confidence
FROM latest_scores
JOIN profiles ON id = covered_recipient_profile_id
LEFT JOIN fairness_by_specialty USING (model_name, specialty)
