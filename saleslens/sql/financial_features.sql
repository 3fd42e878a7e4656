-- Expected result of financial_features, for DuckDB over the source tables registered as views.
WITH d AS (SELECT DISTINCT * FROM order_lines)
SELECT Transaction_ID, CAST((CASE WHEN (CAST((Sales_Amount) * 100 AS HUGEINT)) IS NULL OR (CAST((Sales_Amount) * 100 AS HUGEINT)) = 0 OR (CAST((Profit) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE sign(CAST((Profit) * 100 AS HUGEINT)) * sign(CAST((Sales_Amount) * 100 AS HUGEINT)) * ((2 * abs(CAST((Profit) * 100 AS HUGEINT)) * 10000 + abs(CAST((Sales_Amount) * 100 AS HUGEINT))) // (2 * abs(CAST((Sales_Amount) * 100 AS HUGEINT)))) / 100.0 END) AS DECIMAL(18,2)) AS Profit_Margin_Pct,
  CASE WHEN Quantity > 0 THEN CAST((CASE WHEN (CAST((Quantity) AS HUGEINT) * 100) IS NULL OR (CAST((Quantity) AS HUGEINT) * 100) = 0 OR (CAST((Cost_Amount) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE sign(CAST((Cost_Amount) * 100 AS HUGEINT)) * sign(CAST((Quantity) AS HUGEINT) * 100) * ((2 * abs(CAST((Cost_Amount) * 100 AS HUGEINT)) * 100 + abs(CAST((Quantity) AS HUGEINT) * 100)) // (2 * abs(CAST((Quantity) AS HUGEINT) * 100))) / 100.0 END) AS DECIMAL(18,2)) END AS Unit_Cost,
  CAST(Unit_Price * Quantity - Sales_Amount AS DECIMAL(18,2)) AS Discount_Amount,
  CASE WHEN Discount_Percentage > 0 THEN 1 ELSE 0 END AS Has_Discount, CASE WHEN Profit > 0 THEN 1 ELSE 0 END AS Is_Profitable FROM d
