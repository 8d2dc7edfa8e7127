SELECT b.business_date,
       s.name AS store_name,
       sum(b.amount) FILTER (WHERE NOT isnan(b.amount)) AS total_amount,
       sum(b.stock_sum) / 1000000 AS value_millions
FROM store_balances b
JOIN stores s ON s.id = b.store_id AND s.name = 'Main storeroom'
WHERE b.stock_sum > 0 AND NOT isnan(b.stock_sum) AND b.product_id IN (SELECT id FROM products)
GROUP BY ALL
