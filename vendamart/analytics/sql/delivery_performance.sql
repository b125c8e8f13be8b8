-- uses: reconcile_orders, reconcile_reviews, dim_customer
SELECT customer_state,
    date_trunc('month', order_purchase_timestamp)::DATE AS month,
    count(*) AS order_count,
    count(*) FILTER (rdl_delivery_delay_days > 0) AS late_orders,
    avg(rdl_delivery_delay_days) AS avg_delay_days,
    avg(rdl_approval_delay_hours) AS avg_approval_hours,
    avg(rating) FILTER (rdl_delivery_delay_days > 0) AS late_rating,
    avg(rating) FILTER (rdl_delivery_delay_days <= 0) AS on_time_rating
FROM reconcile_orders
JOIN dim_customer USING (customer_id)
LEFT JOIN (SELECT order_id, avg(review_score) AS rating FROM reconcile_reviews GROUP BY ALL)
    USING (order_id)
WHERE rdl_is_valid AND order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
    AND rdl_delivery_delay_days IS NOT NULL
GROUP BY ALL
