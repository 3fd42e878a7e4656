-- Expected result of null_percentages, for DuckDB over the source tables registered as views.
WITH d AS (SELECT DISTINCT * FROM order_lines),
m AS (SELECT quantile_cont(Customer_Rating, 0.5) AS m_rating, trunc(quantile_cont(Delivery_Days, 0.5)) AS m_days, trunc(quantile_cont(Customer_Age, 0.5)) AS m_age, trunc(quantile_cont(Inventory_Level, 0.5)) AS m_stock FROM d),
dm AS (SELECT * FROM d CROSS JOIN m)
SELECT 'deduplicated' AS stage, 'Transaction_ID' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Transaction_ID)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Order_ID' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Order_ID)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Order_Date' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Order_Date)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Order_Time' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Order_Time)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Order_Year' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Order_Year)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Order_Status' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Order_Status)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Customer_ID' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Customer_ID)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Customer_Name' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Customer_Name)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Customer_Age' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Customer_Age)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Customer_Gender' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Customer_Gender)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Customer_Segment' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Customer_Segment)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Store_ID' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Store_ID)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Store_Name' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Store_Name)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Sales_Representative' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Sales_Representative)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Country' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Country)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Region' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Region)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'City' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(City)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Sales_Channel' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Sales_Channel)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Product_ID' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Product_ID)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Product_Name' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Product_Name)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Product_Category' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Product_Category)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Product_Subcategory' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Product_Subcategory)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Quantity' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Quantity)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Unit_Price' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Unit_Price)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Discount_Percentage' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Discount_Percentage)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Sales_Amount' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Sales_Amount)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Cost_Amount' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Cost_Amount)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Profit' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Profit)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Payment_Method' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Payment_Method)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Shipping_Method' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Shipping_Method)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Delivery_Days' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Delivery_Days)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Return_Flag' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Return_Flag)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Return_Reason' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Return_Reason)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Customer_Rating' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Customer_Rating)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Inventory_Level' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Inventory_Level)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'deduplicated' AS stage, 'Promotion_Code' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Promotion_Code)) * 100.0 / count(*) END AS null_pct FROM d
UNION ALL SELECT 'filled' AS stage, 'Transaction_ID' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Transaction_ID)) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Order_ID' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Order_ID)) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Order_Date' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Order_Date)) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Order_Time' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Order_Time)) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Order_Year' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Order_Year)) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Order_Status' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Order_Status)) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Customer_ID' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Customer_ID)) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Customer_Name' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(coalesce(Customer_Name, 'Unknown'))) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Customer_Age' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(coalesce(Customer_Age, m_age))) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Customer_Gender' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(coalesce(Customer_Gender, 'Unspecified'))) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Customer_Segment' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Customer_Segment)) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Store_ID' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Store_ID)) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Store_Name' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Store_Name)) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Sales_Representative' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Sales_Representative)) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Country' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Country)) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Region' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Region)) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'City' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(City)) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Sales_Channel' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Sales_Channel)) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Product_ID' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Product_ID)) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Product_Name' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(coalesce(Product_Name, 'Unlabeled Item'))) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Product_Category' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Product_Category)) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Product_Subcategory' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Product_Subcategory)) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Quantity' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Quantity)) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Unit_Price' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Unit_Price)) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Discount_Percentage' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Discount_Percentage)) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Sales_Amount' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Sales_Amount)) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Cost_Amount' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Cost_Amount)) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Profit' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Profit)) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Payment_Method' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(coalesce(Payment_Method, 'Other'))) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Shipping_Method' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Shipping_Method)) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Delivery_Days' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(coalesce(Delivery_Days, m_days))) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Return_Flag' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(Return_Flag)) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Return_Reason' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(coalesce(Return_Reason, 'Not Stated'))) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Customer_Rating' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(coalesce(Customer_Rating, m_rating))) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Inventory_Level' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(coalesce(Inventory_Level, m_stock))) * 100.0 / count(*) END AS null_pct FROM dm
UNION ALL SELECT 'filled' AS stage, 'Promotion_Code' AS column_name, CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - count(coalesce(Promotion_Code, 'No Promotion Code'))) * 100.0 / count(*) END AS null_pct FROM dm
