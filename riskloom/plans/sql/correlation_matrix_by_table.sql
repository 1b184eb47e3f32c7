WITH ranked AS (
    SELECT
        dataset, a.attribute AS attribute_a, b.attribute AS attribute_b,
        rank() OVER (cell ORDER BY a.value) - rank() OVER (cell ORDER BY a.value DESC) AS x_rank,
        rank() OVER (cell ORDER BY b.value) - rank() OVER (cell ORDER BY b.value DESC) AS y_rank
    FROM all_numbers a JOIN all_numbers b USING (dataset, row_id)
    WINDOW cell AS (PARTITION BY dataset, a.attribute, b.attribute)
)
-- The rank from below minus the rank from above is twice the mean rank, shifted.
SELECT
    dataset, attribute_a, attribute_b,
    count(*) AS n,
    nullif(corr(x_rank, y_rank), 'NaN') AS r
FROM ranked
GROUP BY ALL
