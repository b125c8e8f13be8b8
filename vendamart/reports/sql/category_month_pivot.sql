-- uses: described_sales
SELECT categoria,
    coalesce(sum(price) FILTER (month_num = 1), 0)::DECIMAL(20, 2) AS gen,
    coalesce(sum(price) FILTER (month_num = 2), 0)::DECIMAL(20, 2) AS feb,
    coalesce(sum(price) FILTER (month_num = 3), 0)::DECIMAL(20, 2) AS mar,
    coalesce(sum(price) FILTER (month_num = 4), 0)::DECIMAL(20, 2) AS apr,
    coalesce(sum(price) FILTER (month_num = 5), 0)::DECIMAL(20, 2) AS mag,
    coalesce(sum(price) FILTER (month_num = 6), 0)::DECIMAL(20, 2) AS giu,
    sum(price)::DECIMAL(20, 2) AS totale_semestre
FROM described_sales
WHERE order_date BETWEEN '2017-01-01' AND '2017-06-30' AND categoria IS NOT NULL
GROUP BY ALL
ORDER BY totale_semestre DESC NULLS FIRST, categoria
LIMIT 10
