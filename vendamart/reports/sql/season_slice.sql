-- uses: described_sales
SELECT categoria,
    month_name AS mese,
    count(*) AS vendite,
    sum(price)::DECIMAL(20, 2) AS ricavo_totale,
    avg(review_score) AS rating_medio
FROM described_sales
WHERE year = 2017 AND month_num IN (1, 2, 12) AND categoria IS NOT NULL
GROUP BY ALL
