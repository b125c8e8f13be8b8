-- uses: described_sales
SELECT month,
    count(*) AS fact_rows,
    count(*) FILTER (copy = 1) AS item_count,
    count(DISTINCT order_id) AS order_count,
    sum(price)::DECIMAL(20, 2) AS reported_revenue,
    (sum(price) FILTER (copy = 1))::DECIMAL(20, 2) AS item_revenue,
    reported_revenue::DOUBLE / nullif(item_revenue, 0)::DOUBLE AS inflation_ratio
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id) AS copy FROM described_sales
)
GROUP BY month
