WITH ranked AS (
    SELECT
        a.label, a.attribute AS attribute_a, b.attribute AS attribute_b, a.value AS x, b.value AS y,
        rank() OVER (cell ORDER BY a.value) - rank() OVER (cell ORDER BY a.value DESC) AS x_rank,
        rank() OVER (cell ORDER BY b.value) - rank() OVER (cell ORDER BY b.value DESC) AS y_rank
    FROM numbers a JOIN numbers b USING (row_id)
    WHERE a.label IS NOT NULL
    WINDOW cell AS (PARTITION BY a.label, a.attribute, b.attribute)
)
-- The rank from below minus the rank from above is twice the mean rank, shifted.
SELECT
    label, attribute_a, attribute_b,
    count(*) AS n,
    nullif(corr(x_rank, y_rank), 'NaN') AS spearman,
    nullif(corr(x, y), 'NaN') AS pearson
FROM ranked
GROUP BY ALL
