WITH d AS (SELECT DISTINCT * FROM order_lines),
m AS (SELECT CAST(trunc(quantile_cont(Delivery_Days, 0.5)) AS INTEGER) AS m_days FROM d),
l AS (
  SELECT Product_ID, Store_ID, Shipping_Method, CAST(Return_Flag = 'Yes' AS INTEGER) AS returned,
    CASE WHEN coalesce(Delivery_Days, m_days) <= 1 THEN 'fast' WHEN coalesce(Delivery_Days, m_days) <= 4 THEN 'standard'
         WHEN coalesce(Delivery_Days, m_days) >= 5 THEN 'delayed' ELSE 'unknown' END AS speed,
    array_to_string(list_transform(string_split(lower(trim(Product_Category, ' ')), ' '),
      lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') AS category
  FROM d, m
),
p AS (SELECT *, avg(returned) OVER (PARTITION BY speed, Shipping_Method) AS p FROM l),
v AS (
  SELECT 'Product_Category' AS dimension, category AS value, returned, p FROM p
  UNION ALL SELECT 'Product_ID', Product_ID, returned, p FROM p
  UNION ALL SELECT 'Store_ID', Store_ID, returned, p FROM p
)
SELECT dimension, value, count(*) AS lines, CAST(sum(returned) AS BIGINT) AS returned_lines,
  sum(p) AS expected_returns, sqrt(sum(p * (1 - p))) AS standard_deviation
FROM v GROUP BY 1, 2
