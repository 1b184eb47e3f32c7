SELECT
    row_id,
    level AS personal_status_sex,
    string_split(level, ':')[1] AS sex,
    CASE
        WHEN regexp_full_match(level, '[^:]*:(divorced|divorced_or_married|married_or_widowed)') THEN 'ever_married'
        ELSE 'single'
    END AS marital_status
FROM all_levels
WHERE dataset = 'train' AND attribute = 'personal_status_sex'
