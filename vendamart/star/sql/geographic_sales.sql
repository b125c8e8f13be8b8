-- uses: described_sales, customer_seller_distance
SELECT customer_state, seller_state,
    count(*) AS total_sales,
    avg(customer_seller_distance_km) AS avg_distance,
    count(*) FILTER (is_cross_state_sale) AS cross_state_sales,
    sum(price)::DECIMAL(20, 2) AS total_revenue,
    avg(freight_value) AS avg_freight
FROM described_sales
JOIN customer_seller_distance USING (order_id, order_item_id)
GROUP BY ALL
