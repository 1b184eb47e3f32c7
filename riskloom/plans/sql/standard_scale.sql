WITH moments AS (
    SELECT attribute, avg(value) AS mean, coalesce(nullif(stddev_pop(value), 0), 1) AS deviation
    FROM numbers GROUP BY ALL
),
scaled AS (
    SELECT dataset, row_id, attribute, (value - mean) / deviation AS z FROM all_numbers JOIN moments USING (attribute)
)
SELECT
    dataset,
    row_id,
    max(z) FILTER (attribute = 'duration_months') AS duration_months,
    max(z) FILTER (attribute = 'credit_amount') AS credit_amount,
    max(z) FILTER (attribute = 'installment_rate') AS installment_rate,
    max(z) FILTER (attribute = 'residence_since') AS residence_since,
    max(z) FILTER (attribute = 'age') AS age,
    max(z) FILTER (attribute = 'existing_credits') AS existing_credits,
    max(z) FILTER (attribute = 'dependents') AS dependents
FROM all_loans LEFT JOIN scaled USING (dataset, row_id)
GROUP BY dataset, row_id
