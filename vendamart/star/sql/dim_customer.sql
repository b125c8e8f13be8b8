-- uses: reconcile_customers, dim_geography
SELECT customer_key, customer_id,
    CASE WHEN customer_city = '' THEN '' ELSE array_to_string(list_transform(
        string_split(customer_city, ''),
        lambda letter, place: if(
            place > 1 AND regexp_full_match(customer_city[place - 1], '\pL'),
            lower(letter),
            upper(letter)
        )
    ), '') END AS customer_city,
    customer_state,
    customer.customer_zip_code_prefix::VARCHAR AS customer_zip_code_prefix,
    rdl_latitude AS customer_latitude,
    rdl_longitude AS customer_longitude,
    geography_key, region
FROM reconcile_customers AS customer
JOIN (SELECT customer_id, min(source_row) AS customer_key FROM raw_customers GROUP BY ALL)
    USING (customer_id)
LEFT JOIN dim_geography ON geography_key = customer.customer_zip_code_prefix
WHERE rdl_is_valid
