-- Stored customers with more than one order, with order count and spend.
SELECT c.customer_id, c.customer_name, c.mobile_number, c.region,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS order_count,
       CAST(SUM(o.total_amount) AS DOUBLE) AS total_spent
FROM stored_orders o
JOIN stored_customers c ON o.mobile_number = c.mobile_number
GROUP BY c.customer_id, c.customer_name, c.mobile_number, c.region
HAVING COUNT(DISTINCT o.order_id) > 1
