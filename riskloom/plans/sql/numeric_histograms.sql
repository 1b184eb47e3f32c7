WITH layouts AS (
    SELECT
        dataset, label, attribute,
        min(value)::HUGEINT AS low,
        max(value) - low AS span,
        CASE WHEN span = 0 THEN 1 ELSE ceil(greatest(
            log2(count(*)) + 1,
            span * cbrt(count(*)) / nullif(2 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)), 0)
        )) END::BIGINT AS bins
    FROM all_numbers
    GROUP BY dataset, label, attribute
)
SELECT
    dataset, label, attribute, bin, bins,
    (low * bins + bin * span) / bins AS lower_edge,
    (low * bins + (bin + 1) * span) / bins AS upper_edge,
    count(*) AS row_count
FROM (
    SELECT *, least((value - low) * bins // greatest(span, 1), bins - 1)::BIGINT AS bin
    FROM all_numbers JOIN layouts USING (dataset, label, attribute)
)
GROUP BY ALL
