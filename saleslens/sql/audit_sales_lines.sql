WITH d AS (SELECT DISTINCT * FROM order_lines),
r AS (
  SELECT 'amount' AS rule, Transaction_ID FROM d
  WHERE abs(CAST(Sales_Amount AS DECIMAL(28, 6)) * 100
    - CAST(Unit_Price AS DECIMAL(18, 2)) * Quantity * (100 - CAST(Discount_Percentage AS DECIMAL(9, 4)))) > 1
  UNION ALL SELECT 'profit', Transaction_ID FROM d WHERE Profit <> Sales_Amount - Cost_Amount
  UNION ALL SELECT 'year', Transaction_ID FROM d WHERE Order_Year <> year(Order_Date)
  UNION ALL SELECT 'return_reason', Transaction_ID FROM d
  WHERE Return_Reason IS NOT NULL AND Return_Flag IS DISTINCT FROM 'Yes'
  UNION ALL SELECT 'return_status', Transaction_ID FROM d
  WHERE lower(trim(Order_Status)) = 'returned' AND Return_Flag IS DISTINCT FROM 'Yes'
  UNION ALL SELECT 'repeated_id', Transaction_ID FROM d
  WHERE Transaction_ID IN (SELECT Transaction_ID FROM d GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'order_customer', Transaction_ID FROM d
  WHERE Order_ID IN (SELECT Order_ID FROM d GROUP BY 1 HAVING count(DISTINCT Customer_ID) > 1)
)
SELECT rule, Transaction_ID, count(*) AS lines FROM r GROUP BY 1, 2
