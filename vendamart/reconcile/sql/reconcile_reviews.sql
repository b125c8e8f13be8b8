SELECT review_id, source_row, order_id, review_score, review_comment_title, review_comment_message,
    review_creation_date, review_answer_timestamp,
    review_comment_message IS NOT NULL AS rdl_has_comment,
    length(coalesce(review_comment_message, ''))::INTEGER AS rdl_comment_length,
    round((epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3.6e9)::INTEGER
        AS rdl_response_time_hours
FROM raw_reviews
WHERE review_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY source_row) = 1
