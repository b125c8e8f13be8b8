-- uses: dim_geography, state_regions
WITH firsts AS (
    SELECT *,
        coalesce(customer_state IN (SELECT state FROM state_regions), false) AS is_valid,
        ((customer_city IS NOT NULL)::INTEGER + (customer_state IS NOT NULL)::INTEGER
            + (customer_zip_code_prefix IS NOT NULL)::INTEGER) / 3 AS filled
    FROM raw_customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY source_row) = 1
)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
    is_valid AS rdl_is_valid,
    if(is_valid, '', 'Invalid state code; ') AS rdl_validation_errors,
    latitude AS rdl_latitude,
    longitude AS rdl_longitude,
    if(latitude IS NULL, 'not_found', 'matched') AS rdl_geocoding_status,
    if(latitude IS NULL, 0, 1)::DECIMAL(3, 2) AS rdl_geocoding_confidence,
    filled::DECIMAL(3, 2) AS rdl_address_completeness_score,
    (if(is_valid, 0.4, 0) + 0.3 * filled + if(latitude IS NULL, 0, 0.3))::DECIMAL(3, 2)
        AS rdl_data_quality_score
FROM firsts
LEFT JOIN dim_geography ON zip_code_prefix = customer_zip_code_prefix::VARCHAR
