-- uses: located_points
SELECT source_row, geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
    count(*) OVER point AS copies,
    source_row = min(source_row) OVER point AS is_first
FROM located_points
WINDOW point AS (PARTITION BY geolocation_zip_code_prefix, geolocation_lat, geolocation_lng)
QUALIFY copies > 1
