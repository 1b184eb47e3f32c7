WITH binned AS (
    SELECT
        row_id, label, attribute,
        min(value::HUGEINT) OVER same AS low,
        least(19, (value - low) * 20 // greatest(max(value) OVER same - low, 1))::INT AS bin
    FROM numbers
    WHERE label IS NOT NULL AND attribute IN ('duration_months', 'credit_amount', 'age')
    WINDOW same AS (PARTITION BY attribute)
)
SELECT a.attribute AS attribute_a, b.attribute AS attribute_b, a.label, a.bin AS bin_a, b.bin AS bin_b, count(*) AS n
FROM binned a JOIN binned b ON a.row_id = b.row_id AND a.attribute <= b.attribute
GROUP BY ALL
