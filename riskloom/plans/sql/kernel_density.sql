WITH curves AS (
    SELECT
        label, attribute,
        count(*) AS n,
        min(value)::DOUBLE AS low,
        max(value) - low AS span,
        stddev_samp(value) * pow(n, -0.2) AS h,
        CASE WHEN span = 0 THEN 1 ELSE ceil(greatest(
            log2(count(*)) + 1,
            span * cbrt(count(*)) / nullif(2 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)), 0)
        )) END::BIGINT AS bins
    FROM numbers
    WHERE attribute IN ('duration_months', 'credit_amount', 'age')
    GROUP BY label, attribute
),
grid AS (
    SELECT *, low + point * span / 199 AS x FROM (SELECT *, unnest(range(200))::INT AS point FROM curves WHERE span > 0)
),
densities AS (
    SELECT
        label, attribute, point, x, n * span / bins AS area,
        avg(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS mean
    FROM grid JOIN numbers USING (label, attribute)
    GROUP BY ALL
)
SELECT label, attribute, point, x, CASE WHEN mean < 1e-30 THEN 0 ELSE mean END AS density, density * area AS height
FROM densities
