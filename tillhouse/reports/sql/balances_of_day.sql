SELECT * FROM store_balances WHERE business_date = DATE '2025-02-20'
