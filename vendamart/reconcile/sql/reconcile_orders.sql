-- uses: flagged_orders
SELECT * EXCLUDE (landed_at)
FROM flagged_orders
QUALIFY order_id IS NULL OR row_number() OVER (PARTITION BY order_id ORDER BY source_row) = 1
