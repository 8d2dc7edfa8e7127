WITH once AS (
    SELECT DISTINCT * REPLACE (coalesce(counteragent, '') AS counteragent) FROM ledger_entries
),
days AS (
    SELECT DATE '2025-02-01' + n::INTEGER AS report_day
    FROM generate_series(0, DATE '2025-03-09' - DATE '2025-02-01') t(n)
)
SELECT site_id, account, counteragent, department, report_day AS business_date,
       coalesce(sum(entry_sum), 0)::DECIMAL(18, 2) AS balance
FROM once
JOIN days ON once.business_date <= report_day
GROUP BY site_id, account, counteragent, department, report_day
