WITH candidates AS (
    SELECT model_name, score, tp, fp, all_defaults, all_goods FROM score_steps
    UNION ALL
    SELECT DISTINCT model_name, NULL, 0, 0, all_defaults, all_goods FROM score_steps
)
SELECT model_name, score AS threshold, tp / all_defaults AS tpr, fp / all_goods AS fpr, tpr - fpr AS youden_j, auc
FROM candidates JOIN model_aucs USING (model_name)
WHERE auc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY model_name ORDER BY tp * all_goods - fp * all_defaults DESC, score DESC NULLS FIRST
) = 1
