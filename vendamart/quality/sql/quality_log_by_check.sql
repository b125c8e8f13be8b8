SELECT check_type, count(*) AS num_checks, avg(quality_score) AS avg_score
FROM past_quality_log
WHERE check_timestamp >= '2018-11-29'
GROUP BY ALL
