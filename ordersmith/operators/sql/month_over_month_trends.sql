-- Monthly true revenue with the previous calendar month's revenue.
WITH m AS (
  SELECT date_trunc('month', order_date_time) AS m,
         CAST(SUM(total_amount) AS DOUBLE) AS revenue,
         CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count
  FROM stored_orders GROUP BY 1
)
SELECT strftime(a.m, '%Y-%m') AS month, a.order_count, a.revenue,
       b.revenue AS prev_revenue,
       (a.revenue - b.revenue) / b.revenue AS change_ratio
FROM m a LEFT JOIN m b ON b.m = a.m - INTERVAL 1 MONTH
