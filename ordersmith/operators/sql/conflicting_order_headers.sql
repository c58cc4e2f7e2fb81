-- Orders whose lines in one file disagree on phone, time or amount.
WITH stripped AS (
  SELECT regexp_replace(order_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS order_id, regexp_replace(mobile_number, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS mobile_number,
         regexp_replace(order_date_time, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t, regexp_replace(sku_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS sku_id,
         regexp_replace(sku_count, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS c, regexp_replace(total_amount, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS a,
         order_date_time AS raw_order_date_time, sku_count AS raw_sku_count,
         total_amount AS raw_total_amount, file_name, line_no, load_date
  FROM order_lines
), parts AS (
  SELECT *,
         TRY_CAST(regexp_extract(t, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 1) || ' ' || regexp_extract(t, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 2)
                  || substr(regexp_extract(t, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 3), 1, 7) AS TIMESTAMP) AS wall,
         regexp_extract(t, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 4) AS suffix,
         regexp_matches(t, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$') AS shaped
  FROM stripped
), typed AS (
  SELECT order_id, mobile_number, sku_id,
         CASE WHEN NOT shaped THEN NULL
              WHEN suffix = '' THEN wall
              WHEN suffix = 'Z' THEN wall + INTERVAL 330 MINUTE
              WHEN CAST(substr(suffix, 2, 2) AS INT) <= 23 AND CAST(substr(suffix, 5, 2) AS INT) <= 59
                THEN wall + to_minutes(CAST(330 - (CASE WHEN suffix LIKE '-%' THEN -1 ELSE 1 END)
                        * (CAST(substr(suffix, 2, 2) AS INT) * 60 + CAST(substr(suffix, 5, 2) AS INT)) AS BIGINT))
         END AS order_date_time,
         CASE WHEN regexp_matches(c, '^[+-]?[0-9]+$') THEN TRY_CAST(c AS INTEGER) END AS sku_count,
         CASE WHEN regexp_matches(a, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(a AS DECIMAL(18,2)) END AS total_amount,
         raw_order_date_time, raw_sku_count, raw_total_amount, file_name, line_no, load_date
  FROM parts
), checked AS (
  SELECT *, concat_ws(',',
           CASE WHEN order_id IS NULL OR order_id = '' THEN 'order_id' END,
           CASE WHEN mobile_number IS NULL OR mobile_number = '' THEN 'mobile_number' END,
           CASE WHEN order_date_time IS NULL THEN 'order_date_time' END,
           CASE WHEN sku_id IS NULL OR sku_id = '' THEN 'sku_id' END,
           CASE WHEN sku_count IS NULL THEN 'sku_count' END,
           CASE WHEN total_amount IS NULL THEN 'total_amount' END) AS failed_fields
  FROM typed
), valid AS (
  SELECT order_id, mobile_number, order_date_time, sku_id, sku_count, total_amount,
         file_name, line_no, load_date
  FROM checked WHERE failed_fields = ''
)
SELECT file_name, order_id, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(DISTINCT mobile_number) AS BIGINT) AS phones,
       CAST(COUNT(DISTINCT order_date_time) AS BIGINT) AS times,
       CAST(COUNT(DISTINCT total_amount) AS BIGINT) AS amounts,
       arg_min(total_amount, line_no) AS kept_amount
FROM valid GROUP BY file_name, order_id
HAVING COUNT(DISTINCT mobile_number) > 1 OR COUNT(DISTINCT order_date_time) > 1
    OR COUNT(DISTINCT total_amount) > 1
