-- Monthly trends at order grain: true revenue, each order once.
WITH n AS (SELECT order_id, COUNT(*) AS n FROM stored_order_items GROUP BY order_id)
SELECT strftime(o.order_date_time, '%Y-%m') AS month,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS order_count,
       CAST(COALESCE(SUM(n.n), 0) AS BIGINT) AS total_items,
       CAST(SUM(o.total_amount) AS DOUBLE) AS total_revenue,
       CAST(SUM(o.total_amount) AS DOUBLE) / COUNT(DISTINCT o.order_id) AS avg_order_value,
       CAST(COUNT(DISTINCT o.mobile_number) AS BIGINT) AS unique_customers
FROM stored_orders o
LEFT JOIN n ON o.order_id = n.order_id
GROUP BY 1
