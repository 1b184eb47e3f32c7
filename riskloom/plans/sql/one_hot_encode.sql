WITH used AS (
    SELECT *, list_position(['checking_status', 'purpose', 'other_debtors'], attribute) AS position
    FROM all_levels
    WHERE position IS NOT NULL
),
vocabulary AS (
    SELECT *, row_number() OVER (PARTITION BY attribute ORDER BY level NULLS LAST) AS place
    FROM (SELECT DISTINCT attribute, level FROM used WHERE dataset = 'train')
),
encoded AS (
    SELECT
        dataset,
        row_id,
        string_agg(used.attribute || '_' || coalesce(used.level, 'nan') || '_encoded', ',' ORDER BY position)
            FILTER (place > 1) AS names,
        bool_or(place IS NULL) AS rejected
    FROM used
    LEFT JOIN vocabulary ON used.attribute = vocabulary.attribute AND used.level IS NOT DISTINCT FROM vocabulary.level
    GROUP BY ALL
)
SELECT
    dataset,
    row_id,
    (SELECT count(*) FROM vocabulary WHERE place > 1)::INT AS width,
    CASE WHEN NOT rejected THEN coalesce(names, '') END AS active,
    rejected
FROM encoded
