-- uses: sales_rows, dim_customer, dim_seller
SELECT order_id, order_item_id, customer_id, seller_id,
    2 * 6371 * asin(sqrt(if(haversine > 1, 1, haversine))) AS customer_seller_distance_km
FROM (
    SELECT DISTINCT order_id, order_item_id, customer_id, seller_id,
        sin(radians(seller_latitude - customer_latitude) / 2) ^ 2
            + cos(radians(customer_latitude)) * cos(radians(seller_latitude))
            * sin(radians(seller_longitude - customer_longitude) / 2) ^ 2 AS haversine
    FROM sales_rows
    JOIN dim_customer USING (customer_id)
    JOIN dim_seller USING (seller_id)
)
