WITH snapshots AS (
    SELECT site_id, store_id, product_id, business_date,
           sum(try_cast(amount::VARCHAR AS DECIMAL(18, 3))) AS amount
    FROM store_balances
    GROUP BY ALL
),
opening AS (
    SELECT * REPLACE (business_date + 1 AS business_date) FROM snapshots
),
moved AS (
    SELECT site_id, store_id, product_id, business_date,
           sum(CASE WHEN incoming THEN amount ELSE -amount END) AS amount
    FROM (SELECT DISTINCT * FROM stock_movements)
    GROUP BY ALL
),
covered AS (
    SELECT site_id, business_date FROM snapshots
    INTERSECT
    SELECT site_id, business_date FROM opening
),
compared AS (
    SELECT site_id, store_id, product_id, business_date,
           coalesce(opening.amount, 0)::DECIMAL(18, 3) AS opening_amount,
           coalesce(moved.amount, 0)::DECIMAL(18, 3) AS moved_amount,
           coalesce(snapshots.amount, 0)::DECIMAL(18, 3) AS closing_amount
    FROM snapshots
    FULL JOIN opening USING (site_id, store_id, product_id, business_date)
    FULL JOIN moved USING (site_id, store_id, product_id, business_date)
)
SELECT compared.*,
       (closing_amount - opening_amount - moved_amount)::DECIMAL(18, 3) AS unexplained_amount
FROM compared
JOIN covered USING (site_id, business_date)
WHERE store_id IS NOT NULL AND product_id IS NOT NULL
  AND closing_amount <> opening_amount + moved_amount
