WITH RECURSIVE
inputs AS MATERIALIZED (
    SELECT *
    FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM applications)
    UNPIVOT INCLUDE NULLS (value FOR attribute_name IN (COLUMNS(* EXCLUDE (row_id))))
),
walk AS (
    SELECT row_id, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id, 0 AS node_no FROM applications
    UNION ALL
    SELECT
        row_id, tree_id, CASE WHEN try_cast(value AS DOUBLE) <= threshold OR value = code THEN yes_node ELSE no_node END
    FROM walk JOIN tree_nodes USING (tree_id, node_no) JOIN inputs USING (row_id, attribute_name)
),
margins AS (SELECT row_id, sum(leaf_value) AS margin FROM walk JOIN tree_nodes USING (tree_id, node_no) GROUP BY ALL)
SELECT row_id, margin, 1 / (1 + exp(-margin)) AS score, (score >= 0.5)::INT AS prediction FROM margins
