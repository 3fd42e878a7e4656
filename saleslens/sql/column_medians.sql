-- Expected result of column_medians, for DuckDB over the source tables registered as views.
WITH d AS (SELECT DISTINCT * FROM order_lines)
SELECT quantile_cont(Customer_Age, 0.5)::DOUBLE AS Customer_Age, quantile_cont(Delivery_Days, 0.5)::DOUBLE AS Delivery_Days,
  quantile_cont(Customer_Rating, 0.5)::DOUBLE AS Customer_Rating, quantile_cont(Inventory_Level, 0.5)::DOUBLE AS Inventory_Level FROM d
