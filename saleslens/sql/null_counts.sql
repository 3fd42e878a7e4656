-- Expected result of null_counts, for DuckDB over the source tables registered as views.
SELECT 'Transaction_ID' AS column_name, CAST(count(*) - count(Transaction_ID) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Order_ID' AS column_name, CAST(count(*) - count(Order_ID) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Order_Date' AS column_name, CAST(count(*) - count(Order_Date) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Order_Time' AS column_name, CAST(count(*) - count(Order_Time) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Order_Year' AS column_name, CAST(count(*) - count(Order_Year) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Order_Status' AS column_name, CAST(count(*) - count(Order_Status) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Customer_ID' AS column_name, CAST(count(*) - count(Customer_ID) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Customer_Name' AS column_name, CAST(count(*) - count(Customer_Name) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Customer_Age' AS column_name, CAST(count(*) - count(Customer_Age) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Customer_Gender' AS column_name, CAST(count(*) - count(Customer_Gender) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Customer_Segment' AS column_name, CAST(count(*) - count(Customer_Segment) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Store_ID' AS column_name, CAST(count(*) - count(Store_ID) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Store_Name' AS column_name, CAST(count(*) - count(Store_Name) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Sales_Representative' AS column_name, CAST(count(*) - count(Sales_Representative) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Country' AS column_name, CAST(count(*) - count(Country) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Region' AS column_name, CAST(count(*) - count(Region) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'City' AS column_name, CAST(count(*) - count(City) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Sales_Channel' AS column_name, CAST(count(*) - count(Sales_Channel) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Product_ID' AS column_name, CAST(count(*) - count(Product_ID) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Product_Name' AS column_name, CAST(count(*) - count(Product_Name) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Product_Category' AS column_name, CAST(count(*) - count(Product_Category) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Product_Subcategory' AS column_name, CAST(count(*) - count(Product_Subcategory) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Quantity' AS column_name, CAST(count(*) - count(Quantity) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Unit_Price' AS column_name, CAST(count(*) - count(Unit_Price) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Discount_Percentage' AS column_name, CAST(count(*) - count(Discount_Percentage) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Sales_Amount' AS column_name, CAST(count(*) - count(Sales_Amount) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Cost_Amount' AS column_name, CAST(count(*) - count(Cost_Amount) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Profit' AS column_name, CAST(count(*) - count(Profit) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Payment_Method' AS column_name, CAST(count(*) - count(Payment_Method) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Shipping_Method' AS column_name, CAST(count(*) - count(Shipping_Method) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Delivery_Days' AS column_name, CAST(count(*) - count(Delivery_Days) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Return_Flag' AS column_name, CAST(count(*) - count(Return_Flag) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Return_Reason' AS column_name, CAST(count(*) - count(Return_Reason) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Customer_Rating' AS column_name, CAST(count(*) - count(Customer_Rating) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Inventory_Level' AS column_name, CAST(count(*) - count(Inventory_Level) AS BIGINT) AS null_count FROM order_lines
UNION ALL SELECT 'Promotion_Code' AS column_name, CAST(count(*) - count(Promotion_Code) AS BIGINT) AS null_count FROM order_lines
