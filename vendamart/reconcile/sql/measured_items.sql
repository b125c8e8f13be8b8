-- The first row of each order line, with its freight percentage before any cap or cast.
SELECT order_id, order_item_id, source_row, product_id, seller_id, shipping_limit_date, price,
    freight_value,
    (price + freight_value)::DECIMAL(11, 2) AS rdl_total_item_value,
    round_even(freight_value::DOUBLE / if(price = 0, 0.01, price)::DOUBLE * 100 * 100, 0) / 100
        AS freight_share
FROM raw_order_items
WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY source_row) = 1
