SELECT
    outcome, attribute, level, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY outcome, attribute) AS share
FROM (SELECT *, unnest([CASE label WHEN 0 THEN 'good' WHEN 1 THEN 'default' END, 'all']) AS outcome FROM levels)
WHERE outcome IS NOT NULL
GROUP BY outcome, attribute, level
