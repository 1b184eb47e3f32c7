WITH observations AS (
    SELECT broker_id, label, value FROM numbers WHERE attribute = 'credit_amount'
),
boxes AS (
    SELECT
        broker_id, label,
        quantile_cont(value, 0.25) AS q1,
        quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low,
        q3 + 1.5 * (q3 - q1) AS high
    FROM observations
    GROUP BY broker_id, label
)
SELECT
    broker_id, label,
    count(*) AS n, q1, median, q3,
    least(min(value) FILTER (value >= low), q1) AS whisker_low,
    greatest(max(value) FILTER (value <= high), q3) AS whisker_high,
    count(*) FILTER (value < low) AS n_below,
    count(*) FILTER (value > high) AS n_above
FROM observations JOIN boxes USING (broker_id, label)
GROUP BY broker_id, label, q1, median, q3
