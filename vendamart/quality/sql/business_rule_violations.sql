-- uses: reconcile_orders, reconcile_order_items
SELECT *
FROM (
    SELECT 'Negative prices or freight' AS check_name, source_row, order_id,
        concat_ws(',', if(price < 0, 'price', NULL), if(freight_value < 0, 'freight_value', NULL))
            AS bad_columns
    FROM reconcile_order_items
    UNION ALL
    SELECT 'Invalid date sequences', source_row, order_id, concat_ws(',',
        CASE WHEN order_approved_at < order_purchase_timestamp THEN 'order_approved_at' END,
        CASE WHEN order_delivered_customer_date < order_purchase_timestamp
            THEN 'order_delivered_customer_date' END
    )
    FROM reconcile_orders
)
WHERE bad_columns <> ''
