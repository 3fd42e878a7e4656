WITH d AS (SELECT DISTINCT * FROM order_lines),
o AS (
  SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY Order_Date,
    CASE WHEN regexp_full_match(Order_Time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN Order_Time ELSE '' END,
    Transaction_ID, Order_ID NULLS FIRST, Order_Time NULLS FIRST, Order_Year NULLS FIRST, Order_Status NULLS FIRST,
    Customer_Name NULLS FIRST, Customer_Age NULLS FIRST, Customer_Gender NULLS FIRST, Customer_Segment NULLS FIRST) AS n
  FROM d
),
c AS (
  SELECT *, n = 1 OR Customer_Segment IS DISTINCT FROM lag(Customer_Segment) OVER (PARTITION BY Customer_ID ORDER BY n) AS opens
  FROM o
),
p AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY Customer_ID ORDER BY n) AS period FROM c),
g AS (
  SELECT Customer_ID, CAST(period AS INTEGER) AS period, any_value(Customer_Segment) AS Customer_Segment,
    min(Order_Date) AS valid_from, count(*) AS lines, CAST(sum(Sales_Amount) AS DOUBLE) AS revenue
  FROM p GROUP BY 1, 2
)
SELECT Customer_ID, period, Customer_Segment, valid_from,
  lead(valid_from) OVER (PARTITION BY Customer_ID ORDER BY period) AS valid_to, lines, revenue
FROM g
