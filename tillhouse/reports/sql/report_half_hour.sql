WITH once AS (
    SELECT DISTINCT * FROM delivery_orders WHERE opened_at IS NOT NULL
)
SELECT site_id,
       time_bucket(INTERVAL 30 MINUTE, opened_at) AS half_hour_date,
       delivery_type,
       count(*) AS order_count,
       coalesce(sum(dish_amount), 0)::DECIMAL(18, 3) AS dish_amount,
       coalesce(sum(revenue), 0) / count(*) AS avg_receipt,
       coalesce(sum(dish_amount), 0) / count(*) AS avg_dish_amount_per_receipt
FROM once
GROUP BY ALL
