-- uses: sales_rows
WITH contents AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM sales_rows)
)
SELECT a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS pair_orders,
    a.baskets AS orders_a,
    b.baskets AS orders_b,
    pair_orders * (SELECT count(DISTINCT order_id) FROM contents) / (orders_a * orders_b) AS lift
FROM contents AS a
JOIN contents AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b
HAVING pair_orders >= 3
