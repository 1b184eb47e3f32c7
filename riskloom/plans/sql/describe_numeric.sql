SELECT
    attribute,
    count(*) AS n,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM (
    SELECT attribute, value::DOUBLE AS value FROM numbers
    UNION ALL
    SELECT 'purchase_price', purchase_price FROM loans WHERE isfinite(purchase_price)
)
GROUP BY attribute
