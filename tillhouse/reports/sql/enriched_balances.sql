SELECT b.site_id, b.business_date, b.product_id, p.name AS product_name, g.name AS group_name,
       c.name AS category_name, b.store_id, s.name AS store_name, b.amount, b.stock_sum
FROM store_balances b
LEFT JOIN products p ON p.id = b.product_id
LEFT JOIN product_groups g ON g.id = p.parent_id
LEFT JOIN product_categories c ON c.id = p.category_id
LEFT JOIN stores s ON s.id = b.store_id
