-- uses: described_sales
SELECT customer_state AS stato,
    customer_city AS citta,
    count(*) AS numero_ordini,
    sum(price)::DECIMAL(20, 2) AS totale_vendite,
    count(DISTINCT customer_id) AS numero_clienti
FROM described_sales
WHERE stato = 'SP'
GROUP BY ALL
ORDER BY totale_vendite DESC NULLS FIRST, citta NULLS LAST
LIMIT 10
