WITH stored AS (
    SELECT * EXCLUDE (row_id) REPLACE (CASE WHEN NOT isnan(purchase_price) THEN purchase_price END AS purchase_price)
    FROM applications
),
kinds AS (
    SELECT
        column_name,
        row_number() OVER () AS position,
        CASE WHEN column_type = 'VARCHAR' THEN 'text' WHEN column_type LIKE 'TIME%' THEN 'time' ELSE 'numeric' END
            AS kind
    FROM (DESCRIBE SELECT * EXCLUDE (row_id) FROM applications)
),
figures AS (
    SELECT
        column_name, count(*) AS total_rows, count(*) - count(value) AS null_count, count(DISTINCT value) AS different
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stored) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT
    column_name,
    kind,
    null_count,
    100 * null_count / total_rows AS null_pct,
    row_number() OVER (ORDER BY null_count DESC, position)::INT AS missing_rank,
    different <= 1 AS is_constant,
    total_rows,
    count(*) OVER ()::INT AS total_columns,
    total_rows - (SELECT count(*) FROM (SELECT DISTINCT * FROM stored)) AS repeated_rows
FROM kinds JOIN figures USING (column_name)
