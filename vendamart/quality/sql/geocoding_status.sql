-- uses: reconcile_customers, reconcile_sellers
SELECT entity_type, rdl_geocoding_status, count(*) AS count
FROM (
    SELECT 'customers' AS entity_type, * FROM reconcile_customers
    UNION ALL BY NAME SELECT 'sellers' AS entity_type, * FROM reconcile_sellers
)
GROUP BY ALL
