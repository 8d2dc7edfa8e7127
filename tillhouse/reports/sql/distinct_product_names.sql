SELECT DISTINCT name FROM products
