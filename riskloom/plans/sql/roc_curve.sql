SELECT
    model_name,
    row_number() OVER from_top AS point,
    score AS threshold,
    tp, fp, tp / all_defaults AS tpr, fp / all_goods AS fpr,
    point = 1 OR (defaults, goods) IS DISTINCT FROM lead((defaults, goods)) OVER from_top AS corner
FROM score_steps
WINDOW from_top AS (PARTITION BY model_name ORDER BY score DESC)
UNION ALL
SELECT DISTINCT model_name, 0, NULL, 0, 0, 0 / all_defaults, 0 / all_goods, true FROM score_steps
