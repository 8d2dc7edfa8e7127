WITH once AS (
    SELECT *,
           CASE WHEN delivered_at >= opened_at THEN epoch(delivered_at - opened_at) / 60 END AS total,
           CASE WHEN delivered_at >= sent_at THEN epoch(delivered_at - sent_at) / 60 END AS travel,
           count(trip_id) OVER (PARTITION BY site_id, trip_id) AS trip_size
    FROM (SELECT DISTINCT * FROM delivery_orders)
)
SELECT site_id,
       opened_at::DATE AS business_date,
       courier,
       unnest(['AVERAGE', 'MAXIMUM']) AS metric_type,
       unnest([avg(total), max(total)]) AS total_time,
       unnest([avg(travel), max(travel)]) AS on_the_way_time,
       count(*) FILTER (WHERE trip_size = 2) AS doubled_orders,
       count(*) FILTER (WHERE trip_size >= 3) AS tripled_orders,
       count(*) AS order_count
FROM once
WHERE opened_at IS NOT NULL AND courier IS NOT NULL
GROUP BY site_id, opened_at::DATE, courier
