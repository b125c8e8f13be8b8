-- uses: reconcile_sellers, reconcile_order_items, reconcile_orders
WITH credible AS (
    SELECT order_id, order_purchase_timestamp
    FROM reconcile_orders JOIN (SELECT source_row, landed_at FROM raw_orders) USING (source_row)
    WHERE rdl_is_valid AND order_purchase_timestamp <= landed_at
)
SELECT seller_id, first_order_date, last_order_date,
    CASE WHEN first_order_date > quiet_until THEN 'new'
        WHEN last_order_date > quiet_until THEN 'active' ELSE 'inactive'
    END AS rdl_active_status
FROM (
    SELECT seller_id,
        min(order_purchase_timestamp)::DATE AS first_order_date,
        max(order_purchase_timestamp)::DATE AS last_order_date
    FROM reconcile_sellers
    LEFT JOIN reconcile_order_items USING (seller_id)
    LEFT JOIN credible USING (order_id)
    GROUP BY ALL
), (SELECT max(order_purchase_timestamp)::DATE - 90 AS quiet_until FROM credible)
