-- uses: reconcile_sellers, reconcile_order_items, reconcile_reviews
SELECT seller_id,
    count(sold.order_id) AS rdl_total_orders,
    coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS rdl_total_revenue,
    avg(rating) AS rdl_avg_rating
FROM reconcile_sellers
LEFT JOIN (
    SELECT seller_id, order_id, sum(price) AS revenue FROM reconcile_order_items GROUP BY ALL
) AS sold USING (seller_id)
LEFT JOIN (SELECT order_id, avg(review_score) AS rating FROM reconcile_reviews GROUP BY ALL)
    USING (order_id)
GROUP BY ALL
