SELECT
    broker_id, count(*) AS n, count(label) AS labelled, count(*) FILTER (label = 1) AS defaults,
    avg(label) AS default_rate
FROM loans
WHERE broker_id IS NOT NULL
GROUP BY broker_id
