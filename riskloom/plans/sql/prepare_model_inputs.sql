WITH bounds AS (
    SELECT attribute, min(value)::DOUBLE AS low, coalesce(nullif(max(value) - low, 0), 1) AS span
    FROM numbers GROUP BY attribute
),
inputs AS (
    SELECT dataset, row_id, label, attribute, (value - low) / span AS input
    FROM all_numbers JOIN bounds USING (attribute)
    UNION ALL
    SELECT dataset, row_id, label, attribute, ordinal FROM all_levels
)
SELECT
    dataset,
    row_id,
    max(input) FILTER (attribute = 'duration_months') AS duration_scaled,
    max(input) FILTER (attribute = 'credit_amount') AS amount_scaled,
    max(input) FILTER (attribute = 'age') AS age_scaled,
    max(input) FILTER (attribute = 'checking_status')::INT AS checking_status,
    max(input) FILTER (attribute = 'savings')::INT AS savings,
    label
FROM inputs
GROUP BY ALL
