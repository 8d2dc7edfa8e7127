SELECT p.name AS product_name, p.product_type, c.name AS category_name
FROM products p
JOIN product_categories c ON c.id = p.category_id
