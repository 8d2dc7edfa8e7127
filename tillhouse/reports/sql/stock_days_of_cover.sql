WITH latest AS (
    SELECT site_id, max(business_date) AS as_of FROM store_balances GROUP BY site_id
),
held AS (
    SELECT site_id, store_id, product_id, as_of,
           sum(try_cast(amount::VARCHAR AS DECIMAL(18, 3))) AS amount
    FROM store_balances JOIN latest USING (site_id)
    WHERE business_date = as_of
    GROUP BY ALL
),
used AS (
    SELECT site_id, store_id, product_id, as_of, sum(amount) / 14 AS per_day
    FROM (SELECT DISTINCT * FROM stock_movements) JOIN latest USING (site_id)
    WHERE NOT coalesce(incoming, false) AND business_date BETWEEN as_of - 13 AND as_of
    GROUP BY ALL
)
SELECT site_id, store_id, product_id, as_of,
       coalesce(amount, 0)::DECIMAL(18, 3) AS on_hand,
       coalesce(per_day, 0) AS daily_use,
       CASE WHEN per_day > 0 THEN greatest(coalesce(amount, 0), 0) / per_day END AS days_of_cover
FROM held
FULL JOIN used USING (site_id, store_id, product_id, as_of)
WHERE store_id IS NOT NULL AND product_id IS NOT NULL
