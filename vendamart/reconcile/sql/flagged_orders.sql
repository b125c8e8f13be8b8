-- Every raw order row with its parsed times and its errors.
WITH pattern AS (
    SELECT '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d' AS shape
),
parsed AS (
    SELECT raw_orders.*,
        list_transform(
            [order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
             order_delivered_customer_date, order_estimated_delivery_date],
            lambda text: CASE WHEN regexp_full_match(text, shape) AND text >= '0001'
                THEN TRY_CAST(text AS TIMESTAMP) END
        ) AS times
    FROM raw_orders, pattern
)
SELECT source_row, order_id, customer_id, order_status,
    times[1] AS order_purchase_timestamp,
    times[2] AS order_approved_at,
    times[3] AS order_delivered_carrier_date,
    times[4] AS order_delivered_customer_date,
    times[5] AS order_estimated_delivery_date,
    errors = '' AS rdl_is_valid,
    errors AS rdl_validation_errors,
    floor((epoch(times[4]) - epoch(times[5])) / 86400)::INTEGER AS rdl_delivery_delay_days,
    round((epoch(times[2]) - epoch(times[1])) / 3600)::INTEGER AS rdl_approval_delay_hours,
    landed_at
FROM (
    SELECT *, concat(
        CASE WHEN order_id IS NULL THEN 'Missing order_id; ' END,
        CASE WHEN customer_id IS NULL THEN 'Missing customer_id; ' END,
        CASE WHEN order_purchase_timestamp IS NULL THEN 'Missing order_purchase_timestamp; ' END,
        CASE WHEN times[2] < times[1] THEN 'Invalid date sequence; ' END
    ) AS errors
    FROM parsed
)
