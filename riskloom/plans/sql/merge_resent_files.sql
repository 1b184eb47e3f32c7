SELECT DISTINCT * EXCLUDE (delivered_at, status)
FROM (FROM parsed_lines QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY file_id))
WHERE status = 'accepted'
