SELECT table_name, sum(quality_score * 100)::BIGINT / (100 * count(quality_score)) AS avg_score
FROM past_quality_log
GROUP BY ALL
ORDER BY avg_score DESC NULLS FIRST, table_name NULLS LAST
LIMIT 3
