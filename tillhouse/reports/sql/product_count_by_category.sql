SELECT c.name AS category_name, count(*) AS product_count
FROM products p
JOIN product_categories c ON c.id = p.category_id
GROUP BY c.name
ORDER BY product_count DESC, category_name NULLS FIRST
