-- Expected result of trailing_months, for DuckDB over the source tables registered as views.
WITH d AS (SELECT DISTINCT * FROM order_lines), mo AS (SELECT DISTINCT CAST(Order_Year AS VARCHAR) || '-' || lpad(CAST(month(Order_Date) AS VARCHAR), 2, '0') AS ym FROM d WHERE CAST(Order_Year AS VARCHAR) || '-' || lpad(CAST(month(Order_Date) AS VARCHAR), 2, '0') IS NOT NULL),
r AS (SELECT ym, row_number() OVER (ORDER BY ym DESC) AS rn, count(*) OVER () AS total FROM mo),
w AS (SELECT * FROM (VALUES (3), (6), (12)) t(window_months))
SELECT CAST(window_months AS INTEGER) AS window_months, min(ym) AS start_month, max(ym) AS end_month, CAST(count(*) AS INTEGER) AS month_count,
  count(*) = max(total) AS full_range FROM w JOIN r ON r.rn <= w.window_months GROUP BY window_months
