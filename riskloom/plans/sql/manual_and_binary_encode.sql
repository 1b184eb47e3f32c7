SELECT
    dataset,
    row_id,
    max(number) FILTER (attribute = 'checking_status') AS checking_encoded,
    max(number) FILTER (attribute = 'savings') AS savings_encoded,
    max(number) FILTER (attribute = 'employment_since') AS employment_encoded,
    (1 - count(*) FILTER (attribute = 'foreign_worker' AND level = 'yes'))::INT AS foreign_encoded
FROM (SELECT *, coalesce(ordinal, CASE WHEN dataset = 'test' THEN -1 END) AS number FROM all_levels)
GROUP BY dataset, row_id
