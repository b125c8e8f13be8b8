-- uses: reconcile_orders
SELECT strftime(full_date, '%Y%m%d')::BIGINT AS time_key,
    full_date,
    (isodow(full_date) - 1)::INTEGER AS day_of_week,
    dayname(full_date) AS day_name,
    day(full_date)::INTEGER AS day_of_month,
    month(full_date)::INTEGER AS month_num,
    monthname(full_date) AS month_name,
    quarter(full_date)::INTEGER AS quarter,
    year(full_date)::INTEGER AS year,
    isodow(full_date) > 5 AS is_weekend,
    false AS is_holiday,
    ['Verão', 'Outono', 'Inverno', 'Primavera'][month(full_date) % 12 // 3 + 1] AS season_brazil
FROM (SELECT DISTINCT order_purchase_timestamp::DATE AS full_date FROM reconcile_orders)
WHERE full_date IS NOT NULL
