-- uses: sales_rows, reconcile_reviews
SELECT sale.order_id, order_item_id, customer_id, product_id, seller_id, order_date,
    payment_sequential, payment_type, review_id, sale.review_score, price, freight_value
FROM sales_rows AS sale
LEFT JOIN reconcile_reviews USING (review_id)
QUALIFY row_number() OVER (
    PARTITION BY sale.order_id, order_item_id
    ORDER BY payment_sequential, review_creation_date DESC NULLS LAST, source_row
) = 1
