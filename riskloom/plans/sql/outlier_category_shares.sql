WITH sides AS (
    SELECT *, row_id IN (
        SELECT row_id FROM judged_numbers WHERE by_fences AND attribute IN ('duration_months', 'credit_amount', 'age')
    ) AS outlier
    FROM levels
)
SELECT
    *,
    outlier_n / nullif(sum(outlier_n) OVER (PARTITION BY attribute), 0) AS outlier_share,
    kept_n / nullif(sum(kept_n) OVER (PARTITION BY attribute), 0) AS kept_share
FROM (
    SELECT attribute, level, count(*) FILTER (outlier) AS outlier_n, count(*) FILTER (NOT outlier) AS kept_n
    FROM sides
    GROUP BY ALL
)
