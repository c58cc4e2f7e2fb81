-- All-time figures of every stored customer who has ordered.
SELECT c.customer_id, c.region,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS order_count,
       CAST(SUM(o.total_amount) AS DOUBLE) AS total_spent,
       CAST(SUM(o.total_amount) AS DOUBLE) / COUNT(DISTINCT o.order_id) AS avg_order_value,
       MIN(o.order_date_time) AS first_order_date,
       MAX(o.order_date_time) AS last_order_date
FROM stored_orders o
JOIN stored_customers c ON o.mobile_number = c.mobile_number
GROUP BY c.customer_id, c.customer_name, c.mobile_number, c.region
