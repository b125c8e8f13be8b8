-- uses: reconcile_order_items, reconcile_payments
SELECT order_id, items_total, paid_total,
    (paid_total - items_total)::DECIMAL(20, 2) AS difference,
    CASE WHEN items_total IS NULL THEN 'no items' WHEN paid_total IS NULL THEN 'no payments'
        WHEN paid_total > items_total THEN 'overpaid' ELSE 'underpaid'
    END AS finding
FROM (
    SELECT order_id,
        (coalesce(sum(price), 0) + coalesce(sum(freight_value), 0))::DECIMAL(20, 2) AS items_total
    FROM reconcile_order_items
    GROUP BY ALL
)
FULL JOIN (
    SELECT order_id, coalesce(sum(payment_value), 0)::DECIMAL(20, 2) AS paid_total
    FROM reconcile_payments
    GROUP BY ALL
) USING (order_id)
WHERE paid_total IS DISTINCT FROM items_total
