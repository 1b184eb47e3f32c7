WITH RECURSIVE
latest AS (
    FROM incoming_applications
    QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY sent_at DESC, message_id DESC) = 1
),
inputs AS MATERIALIZED (
    SELECT *
    FROM (SELECT message_id, COLUMNS(* EXCLUDE (message_id))::VARCHAR FROM latest)
    UNPIVOT INCLUDE NULLS (value FOR attribute_name IN (COLUMNS(* EXCLUDE (message_id))))
),
walk AS (
    SELECT message_id, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id, 0 AS node_no FROM latest
    UNION ALL
    SELECT
        message_id, tree_id,
        CASE WHEN try_cast(value AS DOUBLE) <= threshold OR value = code THEN yes_node ELSE no_node END
    FROM walk JOIN tree_nodes USING (tree_id, node_no) JOIN inputs USING (message_id, attribute_name)
),
margins AS (
    SELECT message_id, sum(leaf_value) AS margin FROM walk JOIN tree_nodes USING (tree_id, node_no) GROUP BY ALL
)
SELECT application_id, message_id, 1 / (1 + exp(-margin)) AS score, (score >= 0.5)::INT AS prediction
FROM latest JOIN margins USING (message_id)
