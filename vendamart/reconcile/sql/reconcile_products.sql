WITH firsts AS (
    SELECT * EXCLUDE (source_row, landed_at),
        concat(
            if(product_weight_g NOT BETWEEN 0 AND 10000, 'Invalid product_weight_g; ', ''),
            if(product_length_cm NOT BETWEEN 0 AND 10000, 'Invalid product_length_cm; ', ''),
            if(product_height_cm NOT BETWEEN 0 AND 10000, 'Invalid product_height_cm; ', ''),
            if(product_width_cm NOT BETWEEN 0 AND 10000, 'Invalid product_width_cm; ', '')
        ) AS errors,
        TRY_CAST(product_length_cm::HUGEINT * product_height_cm * product_width_cm AS BIGINT)
            AS volume
    FROM raw_products
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY source_row) = 1
),
translations AS (
    SELECT *
    FROM raw_category_translation
    QUALIFY row_number() OVER (PARTITION BY product_category_name ORDER BY source_row) = 1
)
SELECT firsts.* EXCLUDE (errors, volume),
    errors = '' AS rdl_is_valid,
    errors AS rdl_validation_errors,
    coalesce(product_category_name_english, firsts.product_category_name) AS rdl_category_english,
    volume AS rdl_volume_cm3,
    CASE WHEN product_weight_g > 5000 THEN 'Very Heavy' WHEN product_weight_g > 2000 THEN 'Heavy'
        WHEN product_weight_g > 500 THEN 'Medium' WHEN product_weight_g > 0 THEN 'Light'
    END AS rdl_weight_category,
    CASE WHEN volume > 8000 THEN 'Large' WHEN volume > 1000 THEN 'Medium'
        WHEN volume > 0 THEN 'Small'
    END AS rdl_size_category,
    CASE WHEN product_description_lenght > 500 THEN 'Long'
        WHEN product_description_lenght > 100 THEN 'Medium'
        WHEN product_description_lenght > 0 THEN 'Short'
    END AS rdl_description_quality,
    list_count([product_weight_g, product_length_cm, product_height_cm, product_width_cm]) = 4
        AS rdl_has_complete_dimensions,
    coalesce(product_photos_qty, 0) > 0 AS rdl_has_photos
FROM firsts
LEFT JOIN translations USING (product_category_name)
