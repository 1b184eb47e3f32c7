WITH vocabulary AS (SELECT attribute, list_sort(list(DISTINCT level))[2:] AS kept FROM levels GROUP BY ALL),
positions AS (SELECT column_name AS attribute, row_number() OVER () AS position FROM (DESCRIBE applications)),
spelled AS (
    SELECT row_id, string_agg(
        array_to_string(list_transform(kept, lambda name: CASE WHEN name = level THEN '1' ELSE '0' END), ''),
        '' ORDER BY position
    ) AS dummies
    FROM all_levels JOIN vocabulary USING (attribute) JOIN positions USING (attribute)
    WHERE dataset = 'train'
    GROUP BY row_id
)
SELECT
    row_id, duration_months, credit_amount, installment_rate, residence_since, age, existing_credits, dependents,
    coalesce(dummies, '') AS dummies
FROM applications LEFT JOIN spelled USING (row_id)
