WITH held AS (SELECT DISTINCT Order_ID, Product_ID FROM order_lines),
single AS (SELECT Product_ID, count(*) AS orders FROM held GROUP BY 1),
pairs AS (
  SELECT a.Product_ID AS product_a, b.Product_ID AS product_b, count(*) AS orders_together
  FROM held a JOIN held b ON a.Order_ID = b.Order_ID AND a.Product_ID < b.Product_ID GROUP BY 1, 2
)
SELECT product_a, product_b, a.orders AS orders_a, b.orders AS orders_b, orders_together,
  CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT Order_ID) FROM held)
    / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs JOIN single a ON a.Product_ID = product_a JOIN single b ON b.Product_ID = product_b
