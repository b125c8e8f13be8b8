-- uses: reconcile_orders, reconcile_order_items, reconcile_reviews
WITH children AS (
    SELECT 'order_items' AS table_name, order_id, landed_at::DATE AS landed
    FROM raw_order_items SEMI JOIN reconcile_order_items USING (source_row)
    UNION ALL
    SELECT 'reviews', order_id, landed_at::DATE
    FROM raw_reviews SEMI JOIN reconcile_reviews USING (source_row)
    UNION ALL
    SELECT 'payments', order_id, arg_min(landed_at, source_row)::DATE
    FROM raw_payments
    WHERE payment_sequential IS NOT NULL
    GROUP BY order_id, payment_sequential
),
parents AS (
    SELECT kept.order_id, kept.order_purchase_timestamp::DATE AS bought, landed_at::DATE AS arrived
    FROM reconcile_orders AS kept JOIN raw_orders USING (source_row)
    WHERE bought IS NOT NULL
)
SELECT table_name,
    date_trunc('month', bought)::DATE AS month,
    count(*) AS total_records,
    count(*) FILTER (landed > arrived) AS after_order_records,
    avg(landed - bought) AS avg_lag_days,
    max(landed - bought)::INTEGER AS max_lag_days
FROM children JOIN parents USING (order_id)
GROUP BY ALL
