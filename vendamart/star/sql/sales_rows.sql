-- uses: reconcile_orders, measured_items, reconcile_payments, reconcile_reviews, dim_customer
-- uses: dim_product, dim_seller
-- The sales fact with natural values in place of its surrogate keys.
SELECT order_id, order_item_id, payment_sequential, review_id, customer_id, product_id, seller_id,
    order_purchase_timestamp::DATE AS order_date,
    payment_type, payment_installments, price, freight_value,
    1 AS quantity,
    payment_value, review_score,
    rdl_total_item_value AS total_item_value,
    (price - freight_value)::DECIMAL(11, 2) AS net_revenue,
    TRY_CAST(if(freight_share > 999.99, 999.99, freight_share) AS DECIMAL(8, 2))
        AS freight_percentage,
    seller_state IS DISTINCT FROM customer_state AS is_cross_state_sale,
    if(is_cross_state_sale, 'Interstate', 'Local') AS shipping_type
FROM reconcile_orders
JOIN measured_items USING (order_id)
JOIN reconcile_payments USING (order_id)
LEFT JOIN reconcile_reviews USING (order_id)
JOIN dim_customer USING (customer_id)
JOIN dim_product USING (product_id)
JOIN dim_seller USING (seller_id)
WHERE rdl_is_valid AND order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
    AND payment_type IS NOT NULL
