WITH observations AS (
    SELECT levels.attribute AS coded_attribute, level, numbers.attribute AS numeric_attribute, value
    FROM levels JOIN numbers USING (row_id)
),
boxes AS (
    SELECT
        coded_attribute, level, numeric_attribute,
        quantile_cont(value, 0.25) AS q1,
        quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low,
        q3 + 1.5 * (q3 - q1) AS high
    FROM observations
    GROUP BY coded_attribute, level, numeric_attribute
)
SELECT
    coded_attribute, level, numeric_attribute,
    count(*) AS n, q1, median, q3,
    least(min(value) FILTER (value >= low), q1) AS whisker_low,
    greatest(max(value) FILTER (value <= high), q3) AS whisker_high,
    count(*) FILTER (value < low) AS n_below,
    count(*) FILTER (value > high) AS n_above
FROM observations JOIN boxes USING (coded_attribute, level, numeric_attribute)
GROUP BY coded_attribute, level, numeric_attribute, q1, median, q3
