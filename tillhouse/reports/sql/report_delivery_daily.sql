WITH once AS (
    SELECT DISTINCT * FROM delivery_orders WHERE opened_at IS NOT NULL
),
days AS (
    SELECT site_id,
           opened_at::DATE AS business_date,
           count(*) AS order_count,
           count(*) FILTER (WHERE delivery_type = 'COURIER') AS order_count_courier,
           count(*) FILTER (WHERE delivery_type = 'PICKUP') AS order_count_pickup,
           coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue,
           coalesce(sum(dish_amount), 0)::DECIMAL(18, 3) AS dish_amount,
           coalesce(sum(order_cost), 0) AS total_cost
    FROM once
    GROUP BY ALL
)
SELECT days.* EXCLUDE (total_cost),
       revenue / order_count AS avg_receipt,
       dish_amount / order_count AS dish_amount_per_order,
       100 * total_cost / nullif(revenue, 0) AS ratio_cost_writeoff,
       100 * revenue / nullif(planned_revenue, 0) AS plan_execution_percent
FROM days
LEFT JOIN revenue_plan USING (site_id, business_date)
