-- uses: reconcile_customers, dim_geography
SELECT customer_id, customer_zip_code_prefix,
    geography_key AS used_zip,
    CASE WHEN used_zip IS NULL THEN 'not_found'
        WHEN used_zip = customer_zip_code_prefix THEN 'matched' ELSE 'approximate'
    END AS rdl_geocoding_status,
    latitude AS rdl_latitude,
    longitude AS rdl_longitude
FROM reconcile_customers
LEFT JOIN dim_geography ON floor(geography_key / 100) = floor(customer_zip_code_prefix / 100)
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY abs(used_zip - customer_zip_code_prefix), used_zip
) = 1
