WITH once AS (
    SELECT DISTINCT * REPLACE (coalesce(incoming, false) AS incoming)
    FROM stock_movements
    WHERE NOT coalesce(is_cost_correction, false)
)
SELECT site_id, document_id, transaction_type, incoming,
       min(business_date) AS business_date,
       min(document_num) AS document_num,
       min(document_type) AS document_type,
       min(store_id) AS primary_store,
       min(account_id) AS secondary_account,
       min(document_comment) AS document_comment,
       coalesce(sum(line_sum), 0)::DECIMAL(18, 2) AS operation_sum,
       coalesce(sum(line_cost), 0)::DECIMAL(18, 2) AS operation_cost,
       coalesce(sum(sum(line_sum)) OVER (PARTITION BY site_id, document_id), 0)::DECIMAL(18, 2)
           AS document_sum
FROM once
GROUP BY site_id, document_id, transaction_type, incoming
