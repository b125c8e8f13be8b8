-- uses: described_sales, state_regions
SELECT ['month', 'quarter', 'year', 'all'][bit_count(grouping(year, quarter, month_num)) + 1]
        AS time_level,
    ['city', 'state', 'region', 'all'][bit_count(grouping(region, state, customer_city)) + 1]
        AS geo_level,
    year, quarter, month_num, region, state,
    customer_city AS city,
    count(*) AS fact_rows,
    sum(price)::DECIMAL(20, 2) AS revenue,
    count(DISTINCT customer_id) AS customers
FROM described_sales
JOIN state_regions ON state = customer_state
GROUP BY ROLLUP (year, quarter, month_num), ROLLUP (region, state, customer_city)
HAVING count(*) > 0
