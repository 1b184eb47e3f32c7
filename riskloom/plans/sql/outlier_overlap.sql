WITH flags AS (
    SELECT
        any_value(label) AS label,
        bool_or(by_zscore) AS zscore,
        bool_or(by_fences) AS iqr,
        bool_or(by_fences AND attribute IN ('duration_months', 'credit_amount')) AS iqr_loan,
        zscore AND iqr AND iqr_loan AS common
    FROM loans LEFT JOIN judged_numbers USING (row_id)
    GROUP BY row_id
)
SELECT row_set, count(*) FILTER (member) AS n, count(*) FILTER (member AND label = 1) AS defaults
FROM flags UNPIVOT INCLUDE NULLS (member FOR row_set IN (zscore, iqr, iqr_loan, common))
GROUP BY row_set
