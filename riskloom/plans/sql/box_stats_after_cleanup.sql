WITH observations AS (
    SELECT
        unnest([
            'none',
            CASE WHEN NOT coalesce(bool_or(by_zscore) OVER loan, false) THEN 'zscore' END,
            CASE WHEN NOT bool_or(by_fences) OVER loan THEN 'iqr' END
        ]) AS rule,
        attribute,
        value
    FROM numbers JOIN judged_numbers USING (row_id, attribute)
    WHERE attribute IN ('duration_months', 'credit_amount', 'age')
    WINDOW loan AS (PARTITION BY row_id)
),
boxes AS (
    SELECT
        rule, attribute,
        quantile_cont(value, 0.25) AS q1,
        quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low,
        q3 + 1.5 * (q3 - q1) AS high
    FROM observations
    GROUP BY rule, attribute
)
SELECT
    rule, attribute,
    count(*) AS n, q1, median, q3,
    least(min(value) FILTER (value >= low), q1) AS whisker_low,
    greatest(max(value) FILTER (value <= high), q3) AS whisker_high,
    count(*) FILTER (value < low) AS n_below,
    count(*) FILTER (value > high) AS n_above
FROM observations JOIN boxes USING (rule, attribute)
GROUP BY rule, attribute, q1, median, q3
