SELECT row_id, coalesce(bool_or(by_zscore), false) AS zscore_outlier, coalesce(bool_or(by_fences), false) AS iqr_outlier
FROM loans
LEFT JOIN (FROM judged_numbers WHERE attribute IN ('duration_months', 'credit_amount', 'age')) USING (row_id)
GROUP BY row_id
