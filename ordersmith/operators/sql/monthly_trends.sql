-- Line-weighted monthly trends: each order counted once per item row.
SELECT strftime(o.order_date_time, '%Y-%m') AS month,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS order_count,
       CAST(COUNT(i.sku_id) AS BIGINT) AS total_items,
       CAST(SUM(o.total_amount) AS DOUBLE) AS total_revenue,
       CAST(SUM(o.total_amount) AS DOUBLE) / COUNT(*) AS avg_order_value,
       CAST(COUNT(DISTINCT o.mobile_number) AS BIGINT) AS unique_customers
FROM stored_orders o
LEFT JOIN stored_order_items i ON o.order_id = i.order_id
GROUP BY 1
