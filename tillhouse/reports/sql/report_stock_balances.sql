WITH once AS (
    SELECT DISTINCT *, CASE WHEN incoming THEN 1 ELSE -1 END AS direction
    FROM stock_movements
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL
),
days AS (
    SELECT DATE '2025-02-01' + n::INTEGER AS report_day
    FROM generate_series(0, DATE '2025-03-09' - DATE '2025-02-01') t(n)
)
SELECT site_id, store_id, product_id, report_day AS business_date,
       coalesce(sum(direction * amount), 0)::DECIMAL(18, 3) AS amount,
       coalesce(sum(direction * line_cost), 0)::DECIMAL(18, 2) AS stock_sum
FROM once
JOIN days ON once.business_date <= report_day
GROUP BY site_id, store_id, product_id, report_day
