-- Expected result of fill_constants, for DuckDB over the source tables registered as views.
WITH d AS (SELECT DISTINCT * FROM order_lines)
SELECT Transaction_ID, coalesce(Customer_Name, 'Unknown') AS Customer_Name, coalesce(Customer_Gender, 'Unspecified') AS Customer_Gender,
  coalesce(Return_Reason, 'Not Stated') AS Return_Reason, coalesce(Promotion_Code, 'No Promotion Code') AS Promotion_Code,
  coalesce(Payment_Method, 'Other') AS Payment_Method, coalesce(Product_Name, 'Unlabeled Item') AS Product_Name FROM d
