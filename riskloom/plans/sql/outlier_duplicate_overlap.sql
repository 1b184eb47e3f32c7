WITH flags AS (
    SELECT
        label,
        row_id IN (
            SELECT row_id FROM judged_numbers
            WHERE by_fences AND attribute IN ('duration_months', 'credit_amount', 'age')
        ) AS outliers,
        row_id > min(row_id) OVER same AS repeats
    FROM loans
    WINDOW same AS (
        PARTITION BY
            checking_status, duration_months, credit_history, purpose, credit_amount, savings, employment_since,
            installment_rate, personal_status_sex, other_debtors, residence_since, property, age, other_plans,
            housing, existing_credits, job, dependents, telephone, foreign_worker, target
    )
)
SELECT row_set, count(*) FILTER (member) AS n, count(*) FILTER (member AND label = 1) AS defaults
FROM (SELECT *, outliers AND repeats AS common FROM flags) UNPIVOT (member FOR row_set IN (outliers, repeats, common))
GROUP BY row_set
