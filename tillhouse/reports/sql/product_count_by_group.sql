WITH pairs AS (
    SELECT 'members' AS relation, g.name AS group_name
    FROM product_groups g JOIN products p ON p.parent_id = g.id
    UNION ALL
    SELECT 'siblings', g.name
    FROM product_groups g JOIN products p ON p.parent_id = g.parent
)
SELECT relation, group_name, count(*) AS product_count
FROM pairs
GROUP BY ALL
ORDER BY relation, product_count DESC, group_name NULLS FIRST
