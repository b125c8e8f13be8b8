-- uses: described_sales, dim_product
WITH largest AS (
    SELECT product_category_name_english AS categoria
    FROM dim_product
    WHERE categoria IS NOT NULL
    GROUP BY categoria
    ORDER BY count(*) DESC, categoria
    LIMIT 3
)
SELECT categoria,
    payment_type AS tipo_pagamento,
    quarter AS trimestre,
    year AS anno,
    count(*) AS numero_vendite,
    sum(price)::DECIMAL(20, 2) AS totale,
    (round(sum(price * 100)::BIGINT / count(price)) / 100)::DECIMAL(10, 2) AS prezzo_medio
FROM described_sales
JOIN largest USING (categoria)
WHERE payment_type IN ('credit_card', 'boleto') AND year IN (2017, 2018)
GROUP BY ALL
