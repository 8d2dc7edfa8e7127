WITH latest AS (
    SELECT * FROM store_balances
    QUALIFY business_date = max(business_date) OVER (PARTITION BY site_id)
)
SELECT s.name AS store_name,
       sum(b.amount) FILTER (WHERE NOT isnan(b.amount)) AS total_amount,
       sum(b.stock_sum) / 1000000 AS value_millions
FROM latest b
JOIN stores s ON s.id = b.store_id
WHERE b.stock_sum > 0 AND NOT isnan(b.stock_sum) AND b.product_id IN (SELECT id FROM products)
GROUP BY s.name
ORDER BY value_millions DESC, store_name NULLS FIRST
