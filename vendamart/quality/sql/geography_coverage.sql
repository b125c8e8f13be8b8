-- uses: dim_customer, dim_seller
SELECT test, count, (round(10000 * count / nullif(members, 0)) / 100)::DECIMAL(5, 2) AS percentage
FROM (
    SELECT 'Customers con geography', count(geography_key), count(*) FROM dim_customer
    UNION ALL SELECT 'Sellers con geography', count(geography_key), count(*) FROM dim_seller
) AS linked (test, count, members)
