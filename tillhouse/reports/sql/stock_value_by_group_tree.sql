WITH RECURSIVE family(head, member) AS (
    SELECT id, id FROM product_groups
    UNION
    SELECT f.head, g.id FROM family f JOIN product_groups g ON g.parent = f.member
),
latest AS (
    SELECT * FROM store_balances
    QUALIFY business_date = max(business_date) OVER (PARTITION BY site_id)
),
stock AS (
    SELECT product_id, sum(stock_sum::VARCHAR::DECIMAL(18, 2)) AS stock_sum
    FROM latest
    WHERE isfinite(stock_sum) AND stock_sum > 0
    GROUP BY product_id
)
SELECT g.id AS group_id,
       g.name AS group_name,
       (SELECT count(*) - 1 FROM family WHERE member = g.id) AS ancestor_count,
       count(DISTINCT f.member) AS group_count,
       count(p.id) AS product_count,
       coalesce(sum(s.stock_sum), 0)::DECIMAL(18, 2) AS stock_sum
FROM product_groups g
JOIN family f ON f.head = g.id
LEFT JOIN products p ON p.parent_id = f.member
LEFT JOIN stock s ON s.product_id = p.id
GROUP BY g.id, g.name
