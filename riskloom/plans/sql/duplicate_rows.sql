SELECT row_id, min(row_id) OVER same AS first_row_id, count(*) OVER same AS copies
FROM applications
WINDOW same AS (
    PARTITION BY
        checking_status, duration_months, credit_history, purpose, credit_amount, savings, employment_since,
        installment_rate, personal_status_sex, other_debtors, residence_since, property, age, other_plans,
        housing, existing_credits, job, dependents, telephone, foreign_worker, target
)
QUALIFY row_id > first_row_id
