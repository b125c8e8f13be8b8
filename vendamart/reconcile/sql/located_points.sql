-- The usable raw points at 8 decimal places, repeats included.
SELECT source_row, geolocation_zip_code_prefix,
    (round_even(geolocation_lat * 1e8, 0)::BIGINT * 0.00000001)::DECIMAL(10, 8) AS geolocation_lat,
    (round_even(geolocation_lng * 1e8, 0)::BIGINT * 0.00000001)::DECIMAL(11, 8) AS geolocation_lng,
    geolocation_city, geolocation_state, landed_at
FROM raw_geolocation AS raw
WHERE geolocation_zip_code_prefix IS NOT NULL
    AND raw.geolocation_lat BETWEEN -90 AND 90
    AND raw.geolocation_lng BETWEEN -180 AND 180
