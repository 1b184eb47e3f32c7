WITH classes AS (
    SELECT
        model_name, entry,
        coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
        coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
        tp + fn AS support,
        (tp + tn) / (tp + fp + fn + tn) AS accuracy
    FROM (
        SELECT model_name, threshold, 'default' AS entry, tp, fp, fn, tn FROM confusions
        UNION ALL
        SELECT model_name, threshold, 'good', tn, fn, fp, tp FROM confusions
    )
    WHERE threshold = 0.5
)
FROM classes
UNION ALL
SELECT model_name, 'macro', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT, accuracy
FROM classes GROUP BY ALL
UNION ALL
SELECT
    model_name, 'weighted', weighted_avg("precision", support), weighted_avg(recall, support),
    weighted_avg(f1, support),
    sum(support)::BIGINT, accuracy
FROM classes
GROUP BY ALL
