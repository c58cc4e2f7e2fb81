"""The four KPIs as Spark SQL statements with bound parameters.

Each statement reads the tables passed to it as ``{customers}``,
``{orders}`` and ``{items}``; the cutoff and the row limit are named
parameters bound at execution, never formatted into the text. Orders are
aggregated per phone (and items per order) before the joins, as in the
DataFrame path, so hot phones are absorbed by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersmith.config import LOOKBACK_DAYS, STORED_AS_OF, TOP_N

REPEAT_CUSTOMERS = """
WITH per_phone AS (
  SELECT mobile_number, COUNT(*) AS n_orders, SUM(total_amount) AS amount
  FROM {orders} GROUP BY mobile_number
), groups AS (
  SELECT customer_id, customer_name, mobile_number, region, COUNT(*) AS k
  FROM {customers} GROUP BY customer_id, customer_name, mobile_number, region
)
SELECT g.customer_id, g.customer_name, g.mobile_number, g.region,
       CAST(p.n_orders AS BIGINT) AS order_count,
       CAST(p.amount * g.k AS DOUBLE) AS total_spent
FROM groups g JOIN per_phone p ON g.mobile_number = p.mobile_number
WHERE p.n_orders > 1
ORDER BY order_count DESC, total_spent DESC, customer_id, customer_name, mobile_number, region
"""

MONTHLY_TRENDS = """
WITH n AS (
  SELECT order_id, COUNT(*) AS n FROM {items} GROUP BY order_id
), o AS (
  SELECT o.order_id, o.mobile_number, o.total_amount, o.order_date_time,
         COALESCE(n.n, 0) AS n, GREATEST(COALESCE(n.n, 0), 1) AS w
  FROM {orders} o LEFT JOIN n ON o.order_id = n.order_id
)
SELECT date_format(order_date_time, 'yyyy-MM') AS month,
       CAST(COUNT(*) AS BIGINT) AS order_count,
       CAST(SUM(n) AS BIGINT) AS total_items,
       CAST(SUM(total_amount * w) AS DOUBLE) AS total_revenue,
       CAST(SUM(total_amount * w) AS DOUBLE) / SUM(w) AS avg_order_value,
       CAST(COUNT(DISTINCT mobile_number) AS BIGINT) AS unique_customers
FROM o
GROUP BY date_format(order_date_time, 'yyyy-MM')
ORDER BY month DESC
"""

REGIONAL_REVENUE = """
WITH per_phone AS (
  SELECT mobile_number, COUNT(*) AS n_orders,
         SUM(total_amount) AS amount, MAX(total_amount) AS max_amount
  FROM {orders} GROUP BY mobile_number
), j AS (
  SELECT c.customer_id, c.region, c.mobile_number, p.n_orders, p.amount, p.max_amount
  FROM {customers} c JOIN per_phone p ON c.mobile_number = p.mobile_number
), by_key AS (
  -- Every joined row counts once for its customer and once for its phone.
  SELECT region, kind, IF(kind = 'phone', mobile_number, customer_id) AS key, MAX(n_orders) AS n_orders,
         SUM(n_orders) AS joined_rows, SUM(amount) AS amount, MAX(max_amount) AS max_amount
  FROM j LATERAL VIEW explode(array('customer', 'phone')) kinds AS kind
  GROUP BY region, kind, IF(kind = 'phone', mobile_number, customer_id)
)
SELECT region,
       COUNT_IF(kind = 'customer' AND key IS NOT NULL) AS customer_count,
       SUM(n_orders) FILTER (WHERE kind = 'phone') AS order_count,
       CAST(SUM(amount) FILTER (WHERE kind = 'phone') AS DOUBLE) AS total_revenue,
       CAST(SUM(amount) FILTER (WHERE kind = 'phone') AS DOUBLE)
         / SUM(joined_rows) FILTER (WHERE kind = 'phone') AS avg_order_value,
       CAST(MAX(max_amount) AS DOUBLE) AS max_order_value
FROM by_key
GROUP BY region
ORDER BY total_revenue DESC, region
"""

TOP_CUSTOMERS = """
WITH per_phone AS (
  SELECT mobile_number, COUNT(*) AS n_orders, SUM(total_amount) AS amount,
         MAX(order_date_time) AS last_time, MIN(order_date_time) AS first_time
  FROM {orders}
  WHERE order_date_time >= CAST(:as_of AS TIMESTAMP_NTZ) - make_dt_interval(:days)
  GROUP BY mobile_number
), groups AS (
  SELECT customer_id, customer_name, mobile_number, region, COUNT(*) AS k
  FROM {customers} GROUP BY customer_id, customer_name, mobile_number, region
)
SELECT g.customer_id, g.customer_name, g.mobile_number, g.region,
       CAST(p.n_orders AS BIGINT) AS order_count,
       CAST(p.amount * g.k AS DOUBLE) AS total_spent,
       p.last_time AS last_order_date,
       p.first_time AS first_order_date
FROM groups g JOIN per_phone p ON g.mobile_number = p.mobile_number
ORDER BY total_spent DESC, customer_id, customer_name, mobile_number, region
LIMIT :top_n
"""

STATEMENTS = {
    "repeat_customers": REPEAT_CUSTOMERS,
    "monthly_trends": MONTHLY_TRENDS,
    "regional_revenue": REGIONAL_REVENUE,
    "top_customers": TOP_CUSTOMERS,
}


def sql_kpis(spark: SparkSession, customers: DataFrame, orders: DataFrame, items: DataFrame,
             as_of: str = STORED_AS_OF, days: int = LOOKBACK_DAYS,
             top_n: int = TOP_N) -> dict[str, DataFrame]:
    """The four KPIs, each one parameterized SQL statement over the given
    tables."""
    tables = {"customers": customers, "orders": orders, "items": items}
    out = {}
    for name, text in STATEMENTS.items():
        args = {"as_of": as_of, "days": int(days), "top_n": int(top_n)} if name == "top_customers" else {}
        out[name] = spark.sql(text, args=args, **tables)
    return out
