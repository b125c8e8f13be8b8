-- uses: located_points, state_regions
SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city,
    geolocation_state,
    true AS rdl_is_primary,
    1::DECIMAL(3, 2) AS rdl_confidence_score,
    coalesce(region, 'Unknown') AS rdl_region
FROM located_points
LEFT JOIN state_regions ON state = geolocation_state
QUALIFY row_number() OVER (
    PARTITION BY geolocation_zip_code_prefix, geolocation_lat, geolocation_lng ORDER BY source_row
) = 1
