SELECT * EXCLUDE (error_message, process_metadata),
    (epoch_us(end_timestamp) - epoch_us(start_timestamp)) / 1e6 AS duration_seconds
FROM past_process_log
