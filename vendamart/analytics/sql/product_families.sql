-- uses: basket_product_pairs
WITH RECURSIVE links AS (
    SELECT product_a AS here, product_b AS there FROM basket_product_pairs
    UNION ALL SELECT product_b, product_a FROM basket_product_pairs
),
reached (origin, product_id) AS (
    SELECT here, here FROM links GROUP BY here HAVING here < min(there)
    UNION
    SELECT origin, there FROM reached JOIN links ON here = product_id WHERE there > origin
)
SELECT product_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size
FROM (SELECT product_id, min(origin) AS family_id FROM reached GROUP BY ALL)
