-- uses: described_sales
WITH sellers AS (
    SELECT seller_state AS stato,
        seller_id AS venditore,
        count(*) AS numero_vendite,
        sum(price)::DECIMAL(20, 2) AS totale_vendite,
        avg(review_score) AS rating_medio
    FROM described_sales
    WHERE stato IN ('SP', 'RJ', 'MG')
    GROUP BY ALL
)
SELECT *,
    (rank() OVER (PARTITION BY stato ORDER BY totale_vendite DESC NULLS FIRST))::INTEGER
        AS rank_stato
FROM sellers
ORDER BY stato, rank_stato, venditore
LIMIT 15
