SELECT avg(quality_score) AS avg_quality,
    min(quality_score) AS min_quality,
    max(quality_score) AS max_quality,
    count(DISTINCT table_name) AS tables_checked
FROM past_quality_log
WHERE check_timestamp >= '2018-11-29'
