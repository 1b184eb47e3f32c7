SELECT DISTINCT
    message_id, attribute, application_id, observed,
    CASE WHEN observed < low THEN 'low' ELSE 'high' END AS side,
    CASE WHEN observed < low THEN low ELSE high END AS fence
FROM (FROM incoming_applications UNPIVOT (observed FOR attribute IN (duration_months, credit_amount, age)))
JOIN fences USING (attribute)
WHERE observed < low OR observed > high
