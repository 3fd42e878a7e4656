-- Expected result of customer_order_sequence, for DuckDB over the source tables registered as views.
WITH d AS (SELECT DISTINCT * FROM order_lines),
s AS (SELECT d.*, CAST(Order_Year AS VARCHAR) || '-' || lpad(CAST(month(Order_Date) AS VARCHAR), 2, '0') AS ym, CAST(row_number() OVER (PARTITION BY Customer_ID ORDER BY Order_Date,
    CASE WHEN regexp_full_match(Order_Time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN Order_Time ELSE '' END, Transaction_ID, Order_ID ASC NULLS FIRST, Order_Time ASC NULLS FIRST, Order_Year ASC NULLS FIRST, Order_Status ASC NULLS FIRST, Customer_Name ASC NULLS FIRST, Customer_Age ASC NULLS FIRST, Customer_Gender ASC NULLS FIRST, Customer_Segment ASC NULLS FIRST, Store_ID ASC NULLS FIRST, Store_Name ASC NULLS FIRST, Sales_Representative ASC NULLS FIRST, Country ASC NULLS FIRST, Region ASC NULLS FIRST, City ASC NULLS FIRST, Sales_Channel ASC NULLS FIRST, Product_ID ASC NULLS FIRST, Product_Name ASC NULLS FIRST, Product_Category ASC NULLS FIRST, Product_Subcategory ASC NULLS FIRST, Quantity ASC NULLS FIRST, Unit_Price ASC NULLS FIRST, Discount_Percentage ASC NULLS FIRST, Sales_Amount ASC NULLS FIRST, Cost_Amount ASC NULLS FIRST, Profit ASC NULLS FIRST, Payment_Method ASC NULLS FIRST, Shipping_Method ASC NULLS FIRST, Delivery_Days ASC NULLS FIRST, Return_Flag ASC NULLS FIRST, Return_Reason ASC NULLS FIRST, Customer_Rating ASC NULLS FIRST, Inventory_Level ASC NULLS FIRST, Promotion_Code ASC NULLS FIRST) AS INTEGER) AS seq FROM d)
SELECT Transaction_ID, Customer_ID, seq AS Customer_Order_Sequence, CASE WHEN seq = 1 THEN 1 ELSE 0 END AS Is_First_Purchase FROM s
