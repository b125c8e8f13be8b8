-- uses: described_sales
SELECT year, quarter, month_name,
    count(*) AS numero_ordini,
    sum(price)::DECIMAL(20, 2) AS totale_vendite,
    avg(price) AS prezzo_medio
FROM described_sales
WHERE year = 2017
GROUP BY ALL
