WITH layouts AS (
    SELECT
        model_name,
        min(score) AS low,
        max(score) - low AS span,
        CASE WHEN span = 0 THEN 1 ELSE ceil(greatest(
            log2(count(*)) + 1,
            span * cbrt(count(*)) / nullif(2 * (quantile_cont(score, 0.75) - quantile_cont(score, 0.25)), 0)
        )) END::BIGINT AS bins
    FROM labelled_scores
    GROUP BY model_name
)
SELECT *, row_count / (width * sum(row_count) OVER (PARTITION BY model_name, label)) AS density
FROM (
    SELECT
        model_name, label,
        CASE WHEN span = 0 THEN 0 ELSE least(floor((score - low) * bins / span), bins - 1) END::BIGINT AS bin,
        bins,
        CASE WHEN span = 0 THEN 1 ELSE span / bins END AS width,
        count(*) AS row_count
    FROM labelled_scores JOIN layouts USING (model_name)
    GROUP BY ALL
)
