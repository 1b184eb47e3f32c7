-- Views that the statements in this folder have in common.
WITH
all_loans AS NOT MATERIALIZED (
    SELECT *, CASE target WHEN 1 THEN 0 WHEN 2 THEN 1 END AS label
    FROM (
        SELECT 'train' AS dataset, * FROM applications
        UNION ALL BY NAME
        SELECT 'test' AS dataset, * FROM holdout_applications
    )
),
loans AS NOT MATERIALIZED (SELECT * FROM all_loans WHERE dataset = 'train'),

-- One row per loan and coded attribute; level and ordinal are null for an unlisted code.
all_levels AS NOT MATERIALIZED (
    SELECT dataset, row_id, broker_id, label, attribute, level_name AS level, ordinal
    FROM (
        FROM all_loans UNPIVOT INCLUDE NULLS (stored FOR attribute IN (
            checking_status, credit_history, purpose, savings, employment_since, personal_status_sex,
            other_debtors, property, other_plans, housing, job, telephone, foreign_worker
        ))
    )
    LEFT JOIN code_book ON attribute_name = attribute AND code = stored
),
levels AS NOT MATERIALIZED (SELECT * FROM all_levels WHERE dataset = 'train' AND level IS NOT NULL),
level_names AS (SELECT map(list(attribute_name || ':' || code), list(level_name)) AS book FROM code_book),

-- One row per loan and non-null numeric attribute.
all_numbers AS NOT MATERIALIZED (
    SELECT dataset, row_id, broker_id, label, attribute, value
    FROM all_loans UNPIVOT (value FOR attribute IN (
        duration_months, credit_amount, installment_rate, residence_since, age, existing_credits, dependents
    ))
),
numbers AS NOT MATERIALIZED (SELECT * FROM all_numbers WHERE dataset = 'train'),

fences AS (
    SELECT attribute, mean, std, q[1] - 1.5 * (q[2] - q[1]) AS low, q[2] + 1.5 * (q[2] - q[1]) AS high
    FROM (
        SELECT attribute, avg(value) AS mean, stddev_samp(value) AS std, quantile_cont(value, [0.25, 0.75]) AS q
        FROM numbers
        GROUP BY attribute
    )
),
judged_numbers AS (
    SELECT row_id, attribute, abs(value - mean) > 3 * std AS by_zscore, value < low OR value > high AS by_fences
    FROM numbers JOIN fences USING (attribute)
),

labelled_scores AS (
    SELECT model_name, row_id, score, scored_at, broker_id, label
    FROM (SELECT DISTINCT * FROM model_scores WHERE score BETWEEN 0 AND 1 AND NOT isnan(score))
    JOIN all_loans USING (row_id)
    WHERE dataset = 'test' AND label IS NOT NULL
),
confusions AS (
    SELECT
        model_name,
        threshold,
        count(*) FILTER (label = 1 AND score >= threshold) AS tp,
        count(*) FILTER (label = 0 AND score >= threshold) AS fp,
        count(*) FILTER (label = 1 AND score < threshold) AS fn,
        count(*) FILTER (label = 0 AND score < threshold) AS tn
    FROM (SELECT *, unnest([0.3, 0.5]::DOUBLE[]) AS threshold FROM labelled_scores)
    GROUP BY ALL
),
-- One row per model and distinct score, with the rows at that score and those at or above it.
score_steps AS (
    SELECT
        *,
        (sum(defaults) OVER from_top)::BIGINT AS tp,
        (sum(goods) OVER from_top)::BIGINT AS fp,
        nullif(sum(defaults) OVER (PARTITION BY model_name), 0) AS all_defaults,
        nullif(sum(goods) OVER (PARTITION BY model_name), 0) AS all_goods
    FROM (SELECT model_name, score, sum(label) AS defaults, sum(1 - label) AS goods FROM labelled_scores GROUP BY ALL)
    WINDOW from_top AS (PARTITION BY model_name ORDER BY score DESC)
),
model_aucs AS (
    SELECT model_name, sum(goods / all_goods * (tp - defaults / 2) / all_defaults) AS auc FROM score_steps GROUP BY ALL
),

split_lines AS (
    SELECT *, list_transform(
        string_split(raw_line, ' '),
        lambda field:
            CASE WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN field END
    ) AS f
    FROM application_lines
),
parsed_lines AS (
    SELECT
        file_id, delivered_at, line_no,
        CASE
            WHEN raw_line IS NULL OR regexp_full_match(raw_line, ' *') THEN 'skipped'
            WHEN len(f) > 21 OR len(list_filter(
                [f[2], f[5], f[8], f[11], f[13], f[16], f[18], f[21]],
                lambda field: field IS NOT NULL
                    AND NOT (regexp_full_match(field, '[+-]?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL)
            )) > 0 THEN 'rejected'
            ELSE 'accepted'
        END AS status,
        f[1] AS checking_status, try_cast(f[2] AS BIGINT) AS duration_months, f[3] AS credit_history,
        f[4] AS purpose, try_cast(f[5] AS BIGINT) AS credit_amount, f[6] AS savings, f[7] AS employment_since,
        try_cast(f[8] AS BIGINT) AS installment_rate, f[9] AS personal_status_sex, f[10] AS other_debtors,
        try_cast(f[11] AS BIGINT) AS residence_since, f[12] AS property, try_cast(f[13] AS BIGINT) AS age,
        f[14] AS other_plans, f[15] AS housing, try_cast(f[16] AS BIGINT) AS existing_credits, f[17] AS job,
        try_cast(f[18] AS BIGINT) AS dependents, f[19] AS telephone, f[20] AS foreign_worker,
        try_cast(f[21] AS BIGINT) AS target
    FROM split_lines
),

tree_nodes AS (SELECT tree_id, unnest(nodes, recursive := true) FROM model_trees)
