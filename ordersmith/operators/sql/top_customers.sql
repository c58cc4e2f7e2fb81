-- Top ten spenders since 2025-04-01 minus 30 days, no upper bound.
SELECT c.customer_id, c.customer_name, c.mobile_number, c.region,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS order_count,
       CAST(SUM(o.total_amount) AS DOUBLE) AS total_spent,
       MAX(o.order_date_time) AS last_order_date,
       MIN(o.order_date_time) AS first_order_date
FROM stored_orders o
JOIN stored_customers c ON o.mobile_number = c.mobile_number
WHERE o.order_date_time >= TIMESTAMP '2025-04-01 00:00:00' - INTERVAL 30 DAY
GROUP BY c.customer_id, c.customer_name, c.mobile_number, c.region
ORDER BY total_spent DESC, c.customer_id
LIMIT 10
