-- uses: sales_rows, dim_customer, dim_product, dim_seller, dim_time
-- Fact rows with the dimension columns that reports group by.
SELECT sales_rows.*, dim_time.*, customer_state, customer_city, seller_state, product_category_name,
    product_category_name_english AS categoria,
    date_trunc('month', order_date)::DATE AS month
FROM sales_rows
JOIN dim_customer USING (customer_id)
JOIN dim_product USING (product_id)
JOIN dim_seller USING (seller_id)
JOIN dim_time ON full_date = order_date
