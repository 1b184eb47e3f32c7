SELECT model_name, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction, unnest([tn, fp, fn, tp]) AS n
FROM confusions
WHERE threshold = 0.5
