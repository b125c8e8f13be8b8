-- uses: sales_rows
SELECT shipping_type AS tipo_vendita,
    count(*) AS numero_ordini,
    (round(sum(freight_value * 100)::BIGINT / count(freight_value)) / 100)::DECIMAL(10, 2)
        AS costo_spedizione_medio,
    (round(sum(freight_percentage * 100)::BIGINT / count(freight_percentage)) / 100)::DECIMAL(10, 2)
        AS percentuale_spedizione,
    sum(price)::DECIMAL(20, 2) AS ricavo_totale
FROM sales_rows
GROUP BY ALL
