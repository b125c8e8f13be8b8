-- uses: sales_rows
SELECT ['1 prodotto', '2-3 prodotti', '4-5 prodotti', '6+ prodotti'][least(products // 2, 3) + 1]
        AS prodotti_per_ordine,
    count(*) AS numero_ordini,
    avg(spent) AS valore_medio_ordine,
    avg(mean_price) AS prezzo_medio
FROM (
    SELECT count(DISTINCT product_id) AS products, sum(price) AS spent, avg(price) AS mean_price
    FROM sales_rows
    GROUP BY order_id
)
GROUP BY ALL
