WITH d AS (SELECT DISTINCT * FROM order_lines),
m AS (SELECT quantile_cont(Customer_Rating, 0.5) AS m_rating FROM d),
g AS (
  SELECT CAST(Order_Year AS VARCHAR) || '-' || strftime(Order_Date, '%m') AS Year_Month,
    count(*) AS n,
    CAST(sum(Sales_Amount) * 100 AS HUGEINT) AS revenue,
    CAST(sum(Profit) * 100 AS HUGEINT) AS profit,
    CAST(coalesce(sum(Sales_Amount) FILTER (Sales_Channel = 'B2B Portal'), 0) * 100 AS HUGEINT) AS b2b,
    count(*) FILTER (Return_Flag = 'Yes') AS returned,
    count(*) FILTER (Discount_Percentage > 0) AS discounted,
    CAST(sum(CAST(coalesce(Customer_Rating, m_rating) AS DECIMAL(28, 4))) * 10000 AS HUGEINT) AS ratings,
    count(coalesce(Customer_Rating, m_rating)) * 10000 AS rated
  FROM d, m GROUP BY 1
),
v AS (
  SELECT Year_Month, 'profit_margin_pct' AS metric, profit * 100 AS num, revenue AS den, 19.0 AS target FROM g
  UNION ALL SELECT Year_Month, 'return_rate_pct', returned * 100, n, 8.0 FROM g
  UNION ALL SELECT Year_Month, 'b2b_revenue_share_pct', b2b * 100, revenue, 30.0 FROM g
  UNION ALL SELECT Year_Month, 'average_rating', ratings, rated, 4.1 FROM g
  UNION ALL SELECT Year_Month, 'discount_frequency_pct', discounted * 100, n, 50.0 FROM g
),
r AS (
  SELECT Year_Month, metric, CAST(target AS DOUBLE) AS target, CASE WHEN coalesce(den, 0) = 0 THEN 0.0 ELSE
    sign(num) * sign(den) * ((2 * abs(num) * 100 + abs(den)) // (2 * abs(den))) / 100.0 END AS value
  FROM v
)
SELECT Year_Month, metric, value, target,
  CASE WHEN metric = 'average_rating' THEN value >= target
       WHEN metric IN ('profit_margin_pct', 'b2b_revenue_share_pct') THEN value > target
       ELSE value < target END AS met
FROM r
