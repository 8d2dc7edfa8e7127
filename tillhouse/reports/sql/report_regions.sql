WITH once AS (
    SELECT DISTINCT * REPLACE (coalesce(region, '') AS region)
    FROM delivery_orders
    WHERE opened_at IS NOT NULL
)
SELECT site_id,
       region,
       count(*) AS order_count,
       avg(epoch(delivered_at - opened_at) / 60) FILTER (WHERE delivered_at >= opened_at)
           AS average_delivery_time,
       100 * count(delivered_at) / count(*) AS delivered_orders_percent,
       max(that_day) AS max_order_count_day
FROM (SELECT *, count(*) OVER (PARTITION BY site_id, region, opened_at::DATE) AS that_day FROM once)
GROUP BY site_id, region
