-- uses: described_sales
WITH RECURSIVE holders AS (
    SELECT categoria, list(DISTINCT order_id) AS order_ids
    FROM described_sales
    WHERE categoria IS NOT NULL
    GROUP BY ALL
),
everything AS (
    SELECT count(DISTINCT order_id) AS baskets FROM described_sales WHERE categoria IS NOT NULL
),
grown (names, order_ids) AS (
    SELECT [categoria], order_ids
    FROM holders, everything
    WHERE len(order_ids) >= 3 AND len(order_ids) * 1000 >= baskets
    UNION ALL
    SELECT list_append(names, categoria), list_intersect(grown.order_ids, holders.order_ids) AS kept
    FROM grown JOIN holders ON categoria > names[-1], everything
    WHERE len(kept) >= 3 AND len(kept) * 1000 >= baskets
)
SELECT array_to_string(names, ' + ') AS categories,
    len(names)::INTEGER AS set_size,
    len(order_ids) AS baskets,
    len(order_ids) / everything.baskets AS support
FROM grown, everything
