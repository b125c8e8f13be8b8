-- uses: described_sales
SELECT product_category_name,
    categoria AS product_category_name_english,
    count(*) AS total_sales,
    sum(price)::DECIMAL(20, 2) AS total_revenue,
    avg(review_score) AS avg_rating
FROM described_sales
GROUP BY ALL
