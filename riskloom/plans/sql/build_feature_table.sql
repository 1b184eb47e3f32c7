WITH scores AS (
    SELECT
        row_id, installment_rate,
        CASE checking_status WHEN 'A11' THEN -1 WHEN 'A12' THEN 2 WHEN 'A13' THEN 3 WHEN 'A14' THEN 0 END
            AS checking_score,
        CASE savings WHEN 'A61' THEN 1 WHEN 'A62' THEN 2 WHEN 'A63' THEN 3 WHEN 'A64' THEN 4 WHEN 'A65' THEN 0 END
            AS savings_score,
        checking_score + savings_score AS financial_score,
        credit_amount / nullif(duration_months, 0) AS monthly_amount,
        [0, 50, 100, 500, 1000][savings_score + 1] / nullif(credit_amount, 0) AS savings_ratio,
        residence_since || '_' || level_name AS residence_housing
    FROM applications LEFT JOIN (FROM code_book WHERE attribute_name = 'housing') ON code = housing
),
norms AS (
    SELECT
        *,
        monthly_amount / nullif(max(monthly_amount) OVER (), 0) AS monthly_norm,
        financial_score / nullif(max(financial_score) OVER (), 0) AS score_norm,
        installment_rate / 100 AS rate_norm,
        0.5 * score_norm * (1 - 0.5 * rate_norm) / nullif(monthly_norm + 1, 0) AS stability
    FROM scores
)
SELECT
    row_id, checking_score, savings_score, financial_score, monthly_amount, monthly_norm, score_norm, rate_norm,
    stability,
    (stability - min(stability) OVER ()) / nullif(max(stability) OVER () - min(stability) OVER (), 0) AS stability_norm,
    savings_ratio, residence_housing
FROM norms
