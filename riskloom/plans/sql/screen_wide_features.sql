WITH measures AS (
    SELECT row_id, attribute AS feature, value::DOUBLE AS value FROM numbers
    UNION ALL
    SELECT row_id, 'purchase_price', purchase_price FROM loans WHERE isfinite(purchase_price)
), indicators AS (
    SELECT row_id, attribute || '_' || level_name AS feature, (level = level_name)::DOUBLE AS value
    FROM levels JOIN code_book ON attribute_name = attribute
), cells AS (
    FROM measures
    UNION ALL
    FROM indicators
    UNION ALL
    SELECT row_id, m.feature || '*' || i.feature, m.value * i.value
    FROM measures m JOIN indicators i USING (row_id)
    WHERE m.feature IN ('duration_months', 'credit_amount', 'installment_rate', 'age', 'purchase_price')
), numbered AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY feature)::SMALLINT AS number FROM cells
), pairs AS (
    SELECT a.number AS one, b.number AS other, count(*) AS n, corr(a.value, b.value) AS r
    FROM numbered a JOIN numbered b ON a.row_id = b.row_id AND a.number < b.number
    GROUP BY ALL
)
SELECT features[one] AS feature_a, features[other] AS feature_b, n, r
FROM pairs, (SELECT list_sort(list(DISTINCT feature)) AS features FROM numbered)
WHERE isfinite(r) AND abs(r) > 0.8
