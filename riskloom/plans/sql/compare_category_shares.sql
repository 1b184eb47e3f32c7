SELECT
    *,
    train_n / nullif(sum(train_n) OVER (PARTITION BY attribute), 0) AS train_share,
    test_n / nullif(sum(test_n) OVER (PARTITION BY attribute), 0) AS test_share
FROM (
    SELECT
        attribute, level, count(*) FILTER (dataset = 'train') AS train_n, count(*) FILTER (dataset = 'test') AS test_n
    FROM all_levels
    WHERE level IS NOT NULL
    GROUP BY ALL
)
