SELECT
    file_id,
    count(DISTINCT delivered_at) AS deliveries,
    count(*) FILTER (status = 'skipped') AS skipped,
    count(*) FILTER (status = 'rejected') AS rejected,
    count(*) FILTER (status = 'accepted') AS accepted,
    count(*) FILTER (status = 'accepted' AND target = 2) AS defaults
FROM (SELECT DISTINCT * FROM parsed_lines)
GROUP BY file_id
