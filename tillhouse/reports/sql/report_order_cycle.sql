WITH stages AS (
    SELECT site_id,
           CASE WHEN cooked_at >= opened_at THEN epoch(cooked_at - opened_at) / 60 END AS cooking,
           CASE WHEN cut_at >= cooked_at THEN epoch(cut_at - cooked_at) / 60 END AS cutting,
           CASE WHEN sent_at >= cut_at THEN epoch(sent_at - cut_at) / 60 END AS shelf,
           CASE WHEN sent_at >= opened_at THEN epoch(sent_at - opened_at) / 60 END AS inside,
           CASE WHEN delivered_at >= sent_at THEN epoch(delivered_at - sent_at) / 60 END AS travel,
           CASE WHEN delivered_at >= opened_at THEN epoch(delivered_at - opened_at) / 60 END AS total
    FROM (SELECT DISTINCT * FROM delivery_orders)
)
SELECT site_id,
       unnest(['AVERAGE', 'MAXIMUM']) AS metric_type,
       unnest([avg(cooking), max(cooking)]) AS pizza_time,
       unnest([avg(cutting), max(cutting)]) AS cutting_time,
       unnest([avg(shelf), max(shelf)]) AS on_shelf_time,
       unnest([avg(inside), max(inside)]) AS in_restaurant_time,
       unnest([avg(travel), max(travel)]) AS on_the_way_time,
       unnest([avg(total), max(total)]) AS total_time
FROM stages
GROUP BY site_id
