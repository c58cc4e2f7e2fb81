-- Revenue, buyers and order sizes per customer region.
SELECT c.region,
       CAST(COUNT(DISTINCT c.customer_id) AS BIGINT) AS customer_count,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS order_count,
       CAST(SUM(o.total_amount) AS DOUBLE) AS total_revenue,
       CAST(SUM(o.total_amount) AS DOUBLE) / COUNT(*) AS avg_order_value,
       CAST(MAX(o.total_amount) AS DOUBLE) AS max_order_value
FROM stored_orders o
JOIN stored_customers c ON o.mobile_number = c.mobile_number
GROUP BY c.region
