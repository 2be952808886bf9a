WITH RECURSIVE nodes AS (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true) FROM forest_trees
), inputs AS (
    SELECT id, 'num__' || name AS feature, x
    FROM (UNPIVOT (SELECT covered_recipient_profile_id AS id, COLUMNS('^(n_.*|.*_amount|share_.*)$')::DOUBLE FROM profiles)
          ON COLUMNS(* EXCLUDE (id)) INTO NAME name VALUE x)
    UNION ALL
    SELECT covered_recipient_profile_id, 'cat__specialty_' || specialty, 1 FROM profiles
), walk AS (
    SELECT covered_recipient_profile_id AS id, unnest((SELECT list(tree_id) FROM forest_trees)) AS tree_id, 0 AS node FROM profiles
    UNION ALL
    SELECT id, tree_id, CASE WHEN coalesce(x, 0) <= threshold THEN left_child ELSE right_child END
    FROM walk JOIN nodes USING (tree_id, node) LEFT JOIN inputs USING (id, feature)
    WHERE feature IS NOT NULL
)
SELECT id AS covered_recipient_profile_id, avg(weight_retained / (weight_lost + weight_retained)) AS proba,
       (proba >= 0.5)::INT AS prediction
FROM walk JOIN nodes USING (tree_id, node)
WHERE feature IS NULL
GROUP BY id
