SELECT
    model_name,
    scored_at::DATE AS score_date,
    count(*) FILTER (label = 1 AND score >= 0.5) AS tp,
    count(*) FILTER (label = 0 AND score >= 0.5) AS fp,
    count(*) FILTER (label = 1 AND score < 0.5) AS fn,
    count(*) FILTER (label = 0 AND score < 0.5) AS tn,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM labelled_scores
GROUP BY model_name, score_date
