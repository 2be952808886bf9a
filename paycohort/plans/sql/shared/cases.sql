SELECT model_name, proba, retained FROM latest_scores JOIN cohort USING (id) WHERE id <> ''
