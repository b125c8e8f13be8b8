-- uses: described_sales
WITH months AS (
    SELECT year, month_name,
        count(*) AS ordini,
        sum(price)::DECIMAL(20, 2) AS vendite_totali,
        lag(vendite_totali) OVER (ORDER BY month) AS vendite_mese_prec
    FROM described_sales
    GROUP BY month, year, month_name
)
SELECT *,
    (round(
        ((vendite_totali - vendite_mese_prec) * 1000000)::HUGEINT
        / nullif((vendite_mese_prec * 100)::HUGEINT, 0)
    ) / 100)::DECIMAL(20, 2) AS crescita_percentuale
FROM months
