-- uses: dim_geography
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state,
    latitude AS rdl_latitude,
    longitude AS rdl_longitude,
    if(latitude IS NULL, 'not_found', 'matched') AS rdl_geocoding_status,
    if(latitude IS NULL, 0, 1)::DECIMAL(3, 2) AS rdl_geocoding_confidence,
    'active' AS rdl_active_status
FROM raw_sellers
LEFT JOIN dim_geography ON zip_code_prefix = seller_zip_code_prefix::VARCHAR
WHERE seller_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY source_row) = 1
