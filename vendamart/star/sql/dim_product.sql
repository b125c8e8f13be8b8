-- uses: reconcile_products
SELECT product_key, product_id, product_category_name,
    rdl_category_english AS product_category_name_english,
    COLUMNS('^product_.*_(lenght|qty|g|cm)$'),
    rdl_weight_category AS weight_category,
    rdl_size_category AS size_category
FROM reconcile_products
JOIN (SELECT product_id, min(source_row) AS product_key FROM raw_products GROUP BY ALL)
    USING (product_id)
WHERE rdl_is_valid
