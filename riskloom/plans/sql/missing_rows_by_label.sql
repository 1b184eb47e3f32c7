WITH known AS (
    SELECT row_id, count(*) AS attributes
    FROM (SELECT row_id FROM levels UNION ALL SELECT row_id FROM numbers) GROUP BY ALL
),
judged AS (
    SELECT
        unnest([CASE label WHEN 0 THEN 'good' WHEN 1 THEN 'default' ELSE 'unknown' END, 'all']) AS outcome,
        label IS NULL OR coalesce(attributes, 0) < 20 AS incomplete
    FROM loans LEFT JOIN known USING (row_id)
)
SELECT
    outcome,
    count(incomplete) AS n,
    count(*) FILTER (incomplete) AS missing_rows,
    100 * missing_rows / nullif(n, 0) AS missing_pct
FROM (VALUES ('good'), ('default'), ('unknown'), ('all')) outcomes(outcome) LEFT JOIN judged USING (outcome)
GROUP BY outcome
