SELECT
    dataset,
    row_id,
    CASE WHEN regexp_full_match(booking_period, ' *[+-]?[0-9]+ *') THEN try_cast(booking_period AS BIGINT) END
        AS period_number,
    period_number IS NOT NULL AS valid
FROM all_loans
