WITH used AS (
    SELECT broker_id, level AS purpose, row_id FROM levels WHERE attribute = 'purpose' AND broker_id IS NOT NULL
),
cells AS (
    SELECT broker_id, purpose, count(row_id) AS observed
    FROM (
        SELECT broker_id, unnest((SELECT list(DISTINCT purpose) FROM used)) AS purpose
        FROM (SELECT DISTINCT broker_id FROM used)
    )
    LEFT JOIN used USING (broker_id, purpose)
    GROUP BY ALL
)
SELECT
    *,
    sum(observed) OVER (PARTITION BY broker_id) * sum(observed) OVER (PARTITION BY purpose) / sum(observed) OVER ()
        AS expected
FROM cells
