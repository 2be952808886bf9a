SELECT * FROM specialty_value_rank WHERE value_rank < volume_rank ORDER BY value_rank, leaf_specialty LIMIT 5
