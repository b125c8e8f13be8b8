-- uses: sales_by_month, sales_by_quarter, sales_by_year, sales_by_state, sales_by_city
-- uses: season_slice, category_payment_dice, category_month_pivot, seller_ranking
-- uses: cross_state_sales, monthly_growth, basket_sizes, weekend_vs_weekday
SELECT report, row_count, revenue::DECIMAL(20, 2) AS revenue
FROM (
    SELECT 'sales_by_month', count(*), sum(totale_vendite) FROM sales_by_month
    UNION ALL SELECT 'sales_by_quarter', count(*), sum(totale_vendite) FROM sales_by_quarter
    UNION ALL SELECT 'sales_by_year', count(*), sum(totale_vendite) FROM sales_by_year
    UNION ALL SELECT 'sales_by_state', count(*), sum(totale_vendite) FROM sales_by_state
    UNION ALL SELECT 'sales_by_city', count(*), sum(totale_vendite) FROM sales_by_city
    UNION ALL SELECT 'season_slice', count(*), sum(ricavo_totale) FROM season_slice
    UNION ALL SELECT 'category_payment_dice', count(*), sum(totale) FROM category_payment_dice
    UNION ALL
    SELECT 'category_month_pivot', count(*), sum(totale_semestre) FROM category_month_pivot
    UNION ALL SELECT 'seller_ranking', count(*), sum(totale_vendite) FROM seller_ranking
    UNION ALL SELECT 'cross_state_sales', count(*), sum(ricavo_totale) FROM cross_state_sales
    UNION ALL SELECT 'monthly_growth', count(*), sum(vendite_totali) FROM monthly_growth
    UNION ALL SELECT 'basket_sizes', count(*), NULL FROM basket_sizes
    UNION ALL SELECT 'weekend_vs_weekday', count(*), sum(vendite_totali) FROM weekend_vs_weekday
) AS totals (report, row_count, revenue)
