-- Expected result of customer_cohort_retention, for DuckDB over the source tables registered as views.
WITH d AS (SELECT DISTINCT * FROM order_lines),
m AS (SELECT DISTINCT Customer_ID, CAST(Order_Year AS VARCHAR) || '-' || lpad(CAST(month(Order_Date) AS VARCHAR), 2, '0') AS ym
      FROM d WHERE Customer_ID IS NOT NULL AND Order_Year IS NOT NULL AND Order_Date IS NOT NULL),
f AS (SELECT Customer_ID, min(ym) AS cohort_month FROM m GROUP BY Customer_ID),
a AS (SELECT f.cohort_month,
        CAST((CAST(m.ym[1:4] AS INTEGER) * 12 + CAST(m.ym[6:7] AS INTEGER)) - (CAST(f.cohort_month[1:4] AS INTEGER) * 12 + CAST(f.cohort_month[6:7] AS INTEGER)) AS INTEGER) AS months_since_first
      FROM m JOIN f USING (Customer_ID)),
c AS (SELECT cohort_month, months_since_first, count(*) AS active_customers FROM a GROUP BY ALL)
SELECT cohort_month, months_since_first, CAST(active_customers AS BIGINT) AS active_customers,
  CAST(max(CASE WHEN months_since_first = 0 THEN active_customers END) OVER (PARTITION BY cohort_month) AS BIGINT) AS cohort_customers,
  sign(active_customers) * ((2 * abs(CAST(active_customers AS HUGEINT)) * 10000 + max(CASE WHEN months_since_first = 0 THEN active_customers END) OVER (PARTITION BY cohort_month))
    // (2 * max(CASE WHEN months_since_first = 0 THEN active_customers END) OVER (PARTITION BY cohort_month))) / 100.0 AS retention_pct
FROM c
