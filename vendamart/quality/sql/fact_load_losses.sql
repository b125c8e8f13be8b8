-- uses: reconcile_order_items, reconcile_orders, reconcile_payments, dim_customer, dim_product
-- uses: dim_seller
SELECT CASE WHEN rdl_is_valid IS NULL THEN 'no order'
        WHEN NOT rdl_is_valid THEN 'invalid order'
        WHEN order_status IS DISTINCT FROM 'delivered' THEN 'not delivered'
        WHEN order_purchase_timestamp IS NULL THEN 'no purchase time'
        WHEN coalesce(typed_payments, 0) = 0 THEN 'no payment'
        WHEN customer_key IS NULL THEN 'no customer'
        WHEN product_key IS NULL THEN 'no product'
        WHEN seller_key IS NULL THEN 'no seller'
        ELSE 'loaded'
    END AS outcome,
    count(*) AS item_count,
    sum(price)::DECIMAL(20, 2) AS revenue
FROM reconcile_order_items
LEFT JOIN reconcile_orders USING (order_id)
LEFT JOIN (
    SELECT order_id, count(payment_type) AS typed_payments FROM reconcile_payments GROUP BY ALL
) USING (order_id)
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_seller USING (seller_id)
GROUP BY ALL
