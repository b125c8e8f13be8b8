-- uses: described_sales
SELECT if(is_weekend, 'Weekend', 'Giorni Feriali') AS tipo_giorno,
    count(*) AS numero_ordini,
    sum(price)::DECIMAL(20, 2) AS vendite_totali,
    avg(price) AS ticket_medio,
    avg(review_score) AS soddisfazione_media,
    count(DISTINCT customer_id) AS clienti_unici
FROM described_sales
GROUP BY ALL
