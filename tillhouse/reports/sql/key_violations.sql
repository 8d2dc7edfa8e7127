WITH offenders(table_name, column_name, key_value, violation) AS (
    SELECT 'stock_movements', 'line_id', line_id::VARCHAR, 'repeated'
    FROM stock_movements QUALIFY count(*) OVER (PARTITION BY line_id) > 1
    UNION ALL
    SELECT 'delivery_orders', 'order_id', order_id::VARCHAR, 'repeated'
    FROM delivery_orders QUALIFY count(*) OVER (PARTITION BY order_id) > 1
    UNION ALL
    SELECT 'ledger_entries', 'entry_id', entry_id::VARCHAR, 'repeated'
    FROM ledger_entries QUALIFY count(*) OVER (PARTITION BY entry_id) > 1
    UNION ALL
    SELECT 'store_balances', 'store_id', t.store_id, 'orphan'
    FROM store_balances t ANTI JOIN stores target ON target.id = t.store_id
    WHERE t.store_id IS NOT NULL
    UNION ALL
    SELECT 'store_balances', 'product_id', t.product_id, 'orphan'
    FROM store_balances t ANTI JOIN products target ON target.id = t.product_id
    WHERE t.product_id IS NOT NULL
    UNION ALL
    SELECT 'stock_movements', 'store_id', t.store_id, 'orphan'
    FROM stock_movements t ANTI JOIN stores target ON target.id = t.store_id
    WHERE t.store_id IS NOT NULL
    UNION ALL
    SELECT 'stock_movements', 'product_id', t.product_id, 'orphan'
    FROM stock_movements t ANTI JOIN products target ON target.id = t.product_id
    WHERE t.product_id IS NOT NULL
    UNION ALL
    SELECT 'products', 'parent_id', t.parent_id, 'orphan'
    FROM products t ANTI JOIN product_groups target ON target.id = t.parent_id
    WHERE t.parent_id IS NOT NULL
    UNION ALL
    SELECT 'products', 'category_id', t.category_id, 'orphan'
    FROM products t ANTI JOIN product_categories target ON target.id = t.category_id
    WHERE t.category_id IS NOT NULL
    UNION ALL
    SELECT 'product_groups', 'parent', t.parent, 'orphan'
    FROM product_groups t ANTI JOIN product_groups target ON target.id = t.parent
    WHERE t.parent IS NOT NULL
    UNION ALL
    SELECT 'store_balances', 'store_id', NULL, 'null' FROM store_balances WHERE store_id IS NULL
    UNION ALL
    SELECT 'store_balances', 'product_id', NULL, 'null' FROM store_balances WHERE product_id IS NULL
    UNION ALL
    SELECT 'stock_movements', 'store_id', NULL, 'null' FROM stock_movements WHERE store_id IS NULL
    UNION ALL
    SELECT 'stock_movements', 'product_id', NULL, 'null' FROM stock_movements WHERE product_id IS NULL
)
SELECT *, count(*) AS row_count FROM offenders GROUP BY ALL
