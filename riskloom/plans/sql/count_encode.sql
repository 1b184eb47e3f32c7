WITH keyed AS (SELECT dataset, row_id, label, broker_id, level FROM all_levels WHERE attribute = 'purpose'),
by_broker AS (SELECT broker_id, count(*) AS encoded FROM keyed WHERE dataset = 'train' GROUP BY ALL),
by_purpose AS (SELECT level, count(*) AS encoded FROM keyed WHERE dataset = 'train' GROUP BY ALL)
SELECT
    dataset,
    row_id,
    coalesce(by_broker.encoded, fallback) AS broker_encoded,
    coalesce(by_purpose.encoded, fallback) AS purpose_encoded
FROM (SELECT *, CASE WHEN dataset = 'test' THEN 0 END AS fallback FROM keyed)
LEFT JOIN by_broker USING (broker_id)
LEFT JOIN by_purpose USING (level)
