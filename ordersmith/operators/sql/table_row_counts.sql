-- Row count of each stored table.
SELECT 'customers' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM stored_customers
UNION ALL SELECT 'orders', CAST(COUNT(*) AS BIGINT) FROM stored_orders
UNION ALL SELECT 'order_items', CAST(COUNT(*) AS BIGINT) FROM stored_order_items
