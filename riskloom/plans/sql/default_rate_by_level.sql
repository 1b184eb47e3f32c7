SELECT *, row_number() OVER (PARTITION BY attribute ORDER BY default_pct NULLS LAST, level)::INT AS rate_rank
FROM (
    SELECT
        attribute,
        level,
        count(label) AS labelled,
        count(*) FILTER (label = 1) AS defaults,
        100 * defaults / nullif(labelled, 0) AS default_pct
    FROM levels
    GROUP BY attribute, level
)
