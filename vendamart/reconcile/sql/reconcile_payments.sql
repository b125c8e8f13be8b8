WITH firsts AS (
    SELECT * EXCLUDE (source_row, landed_at)
    FROM raw_payments
    WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY source_row) = 1
)
SELECT *,
    (sum(payment_value) OVER whole_order)::DECIMAL(20, 2) AS rdl_total_order_value,
    (count(DISTINCT payment_type) OVER whole_order)::INTEGER AS rdl_payment_method_count,
    count(*) OVER whole_order > 1 AS rdl_is_multi_payment
FROM firsts
WINDOW whole_order AS (PARTITION BY order_id)
