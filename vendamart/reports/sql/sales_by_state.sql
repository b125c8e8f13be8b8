-- uses: described_sales
SELECT customer_state AS stato,
    count(*) AS numero_ordini,
    sum(price)::DECIMAL(20, 2) AS totale_vendite,
    count(DISTINCT customer_id) AS numero_clienti
FROM described_sales
WHERE stato IN ('SP', 'RJ', 'MG')
GROUP BY ALL
