-- uses: reconcile_geolocation, dim_geography
SELECT *
FROM (
    SELECT 'RDL Geolocation', count(*), count(DISTINCT geolocation_zip_code_prefix)
    FROM reconcile_geolocation
    UNION ALL
    SELECT 'DW Geography', count(*), count(DISTINCT geography_key) FROM dim_geography
) AS sides (description, total_records, unique_values)
