-- Null count per customer field after missing-value tokens become null.
WITH tokens AS (
  SELECT CASE WHEN customer_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_id END AS customer_id,
         CASE WHEN customer_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_name END AS customer_name,
         CASE WHEN mobile_number IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE mobile_number END AS mobile_number,
         CASE WHEN region IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE region END AS region,
         file_name, line_no, load_date
  FROM customer_feed
), c AS (
  SELECT 'customer_id' AS column_name, CAST(COUNT(*) - COUNT(customer_id) AS BIGINT) AS null_count FROM tokens
  UNION ALL SELECT 'customer_name', CAST(COUNT(*) - COUNT(customer_name) AS BIGINT) FROM tokens
  UNION ALL SELECT 'mobile_number', CAST(COUNT(*) - COUNT(mobile_number) AS BIGINT) FROM tokens
  UNION ALL SELECT 'region', CAST(COUNT(*) - COUNT(region) AS BIGINT) FROM tokens
)
SELECT * FROM c WHERE null_count > 0
