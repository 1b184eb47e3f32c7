SELECT
    row_id,
    book['checking_status:' || checking_status] AS checking_status,
    duration_months,
    book['credit_history:' || credit_history] AS credit_history,
    book['purpose:' || purpose] AS purpose,
    credit_amount,
    book['savings:' || savings] AS savings,
    book['employment_since:' || employment_since] AS employment_since,
    installment_rate,
    book['personal_status_sex:' || personal_status_sex] AS personal_status_sex,
    book['other_debtors:' || other_debtors] AS other_debtors,
    residence_since,
    book['property:' || property] AS property,
    age,
    book['other_plans:' || other_plans] AS other_plans,
    book['housing:' || housing] AS housing,
    existing_credits,
    book['job:' || job] AS job,
    dependents,
    book['telephone:' || telephone] AS telephone,
    book['foreign_worker:' || foreign_worker] AS foreign_worker,
    label
FROM (SELECT *, (SELECT book FROM level_names) AS book FROM loans)
