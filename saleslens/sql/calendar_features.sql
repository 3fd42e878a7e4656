-- Expected result of calendar_features, for DuckDB over the source tables registered as views.
WITH d AS (SELECT DISTINCT * FROM order_lines), t AS (SELECT d.*, CASE WHEN regexp_full_match(Order_Time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN CAST(Order_Time[1:2] AS INTEGER) END AS hr FROM d)
SELECT Transaction_ID, month(Order_Date) AS Order_Month, quarter(Order_Date) AS Order_Quarter, dayname(Order_Date) AS Day_Name,
  CASE WHEN dayofweek(Order_Date) IN (0, 6) THEN 1 ELSE 0 END AS Is_Weekend, hr AS Order_Hour,
  CASE WHEN hr BETWEEN 6 AND 11 THEN 'Morning' WHEN hr BETWEEN 12 AND 16 THEN 'Afternoon' WHEN hr BETWEEN 17 AND 21 THEN 'Evening' ELSE 'Night' END AS Day_Part,
  CAST(Order_Year AS VARCHAR) || '-' || lpad(CAST(month(Order_Date) AS VARCHAR), 2, '0') AS Year_Month FROM t
