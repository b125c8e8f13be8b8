-- uses: described_sales, reconcile_customers
WITH purchases AS (
    SELECT customer_unique_id AS buyer, order_id, month,
        min(month) OVER (PARTITION BY buyer) AS cohort_month
    FROM described_sales JOIN reconcile_customers USING (customer_id)
    WHERE buyer IS NOT NULL
)
SELECT cohort_month,
    date_diff('month', cohort_month, month)::INTEGER AS months_since,
    count(DISTINCT buyer) AS buyers,
    count(DISTINCT order_id) AS order_count,
    buyers / first(buyers) OVER (PARTITION BY cohort_month ORDER BY months_since) AS retention
FROM purchases
GROUP BY cohort_month, months_since
