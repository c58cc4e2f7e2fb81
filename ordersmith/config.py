"""Constants whose values decide results."""

# Business time zone. Times written without an offset are wall time here.
BUSINESS_ZONE = "Asia/Kolkata"

# Look-back of the top-customer KPI and its row limit.
LOOKBACK_DAYS = 30
TOP_N = 10

# Default as-of instants: the stored snapshot ends before 2025-04-01, the
# daily feeds end before 2025-07-01.
STORED_AS_OF = "2025-04-01 00:00:00"
FEED_AS_OF = "2025-07-01 00:00:00"

# Texts read as missing in a customer CSV field, matched exactly on the
# untrimmed text (the default missing-value tokens of the pandas CSV reader).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Value used for a missing customer name or region.
UNKNOWN = "Unknown"

# The four customer fields, the six order-line tags, and the three
# normalized tables' columns, in their published order.
CUSTOMER_FIELDS = ("customer_id", "customer_name", "mobile_number", "region")
ORDER_TAGS = ("order_id", "mobile_number", "order_date_time", "sku_id",
              "sku_count", "total_amount")
ORDER_COLUMNS = ("order_id", "mobile_number", "order_date_time", "total_amount")
ITEM_COLUMNS = ("order_id", "sku_id", "sku_count")

# Text length limits of the stored schema, in characters.
MAX_LENGTHS = {
    ("customers", "customer_id"): 50,
    ("customers", "customer_name"): 255,
    ("customers", "mobile_number"): 15,
    ("customers", "region"): 100,
    ("orders", "order_id"): 50,
    ("orders", "mobile_number"): 15,
    ("order_items", "order_id"): 50,
    ("order_items", "sku_id"): 50,
}

# Names of the three stored tables as they are published.
TABLE_NAMES = ("customers", "orders", "order_items")
