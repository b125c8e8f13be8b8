-- uses: reconcile_geolocation
SELECT geolocation_zip_code_prefix AS geography_key,
    geolocation_zip_code_prefix::VARCHAR AS zip_code_prefix,
    geolocation_city AS city,
    geolocation_state AS state,
    geolocation_lat AS latitude,
    geolocation_lng AS longitude,
    rdl_region AS region
FROM reconcile_geolocation
QUALIFY row_number() OVER (PARTITION BY geography_key ORDER BY latitude, longitude) = 1
