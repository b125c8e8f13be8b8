-- uses: quality_summary, sales_rows, dim_customer, dim_product
SELECT *,
    CASE table_name WHEN 'orders' THEN (SELECT count(DISTINCT order_id) FROM sales_rows)
        WHEN 'customers' THEN (SELECT count(*) FROM dim_customer)
        ELSE (SELECT count(*) FROM dim_product)
    END AS loaded_records
FROM quality_summary
