-- Order ids with stored items but no stored order header.
SELECT i.order_id, CAST(COUNT(*) AS BIGINT) AS items
FROM stored_order_items i
WHERE i.order_id NOT IN (SELECT order_id FROM stored_orders)
GROUP BY i.order_id
