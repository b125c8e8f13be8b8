-- uses: reconcile_sellers, dim_geography
SELECT seller_key, seller_id, seller_city, seller_state,
    seller.seller_zip_code_prefix::VARCHAR AS seller_zip_code_prefix,
    latitude AS seller_latitude,
    longitude AS seller_longitude,
    geography_key, region
FROM reconcile_sellers AS seller
JOIN (SELECT seller_id, min(source_row) AS seller_key FROM raw_sellers GROUP BY ALL)
    USING (seller_id)
LEFT JOIN dim_geography ON geography_key = seller.seller_zip_code_prefix
