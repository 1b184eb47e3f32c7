WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM labelled_scores
    WHERE broker_id IS NOT NULL
    WINDOW by_score AS (PARTITION BY model_name, broker_id ORDER BY score)
)
SELECT
    model_name,
    broker_id,
    count(*) AS n,
    count(*) FILTER (label = 1) AS defaults,
    (sum(mean_rank * label) - defaults * (defaults + 1) / 2) / nullif(defaults * (n - defaults), 0) AS auc
FROM ranked
GROUP BY model_name, broker_id
