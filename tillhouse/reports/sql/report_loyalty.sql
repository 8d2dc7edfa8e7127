WITH once AS (
    SELECT DISTINCT *, opened_at::DATE AS business_date
    FROM delivery_orders
    WHERE opened_at IS NOT NULL
),
regions AS (
    SELECT site_id, business_date, coalesce(nullif(region, ''), 'Неизвестно') AS region,
           count(*) AS region_order_count
    FROM once
    GROUP BY 1, 2, 3
),
visits AS (
    SELECT site_id, business_date, count(*) AS placed,
           row_number() OVER (PARTITION BY site_id, customer_id ORDER BY business_date) AS visit
    FROM once
    WHERE customer_id IS NOT NULL
    GROUP BY site_id, business_date, customer_id
),
guests AS (
    SELECT site_id, business_date, count(*) FILTER (WHERE visit = 1) AS newcomers,
           avg(placed) AS mean_orders, max(placed)::DOUBLE AS most_orders
    FROM visits
    GROUP BY ALL
)
SELECT site_id,
       business_date,
       unnest(['AVERAGE', 'MAXIMUM']) AS metric_type,
       region,
       coalesce(newcomers, 0) AS new_guest_count,
       unnest([mean_orders, most_orders]) AS order_count_per_guest,
       (sum(region_order_count) OVER site_day)::BIGINT AS total_order_count,
       region_order_count
FROM regions
LEFT JOIN guests USING (site_id, business_date)
WINDOW site_day AS (PARTITION BY site_id, business_date)
