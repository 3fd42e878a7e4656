-- Expected result of age_cohort_share, for DuckDB over the source tables registered as views.
WITH d AS (SELECT DISTINCT * FROM order_lines),
m AS (SELECT quantile_cont(Customer_Rating, 0.5) AS m_rating, trunc(quantile_cont(Delivery_Days, 0.5)) AS m_days, trunc(quantile_cont(Customer_Age, 0.5)) AS m_age, trunc(quantile_cont(Inventory_Level, 0.5)) AS m_stock FROM d),
c AS (
  SELECT d.*,
    CASE WHEN (Product_Category) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(Product_Category, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END AS cat,
    CASE WHEN (CASE WHEN CASE WHEN (Region) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(Region, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END = 'Nrw' THEN 'North Rhine-Westphalia' WHEN CASE WHEN (Region) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(Region, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END = 'North East' THEN 'Northeast' ELSE CASE WHEN (Region) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(Region, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END END) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(CASE WHEN CASE WHEN (Region) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(Region, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END = 'Nrw' THEN 'North Rhine-Westphalia' WHEN CASE WHEN (Region) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(Region, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END = 'North East' THEN 'Northeast' ELSE CASE WHEN (Region) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(Region, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END END, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END AS std_region,
    CASE lower(trim(regexp_replace(coalesce(Payment_Method, 'Other'), '[ \t\n\r\f\x0B]+', ' ', 'g'), ' ')) WHEN 'debitcard' THEN 'Debit Card' WHEN 'paypal' THEN 'PayPal' WHEN 'upi' THEN 'UPI' ELSE CASE WHEN (lower(trim(regexp_replace(coalesce(Payment_Method, 'Other'), '[ \t\n\r\f\x0B]+', ' ', 'g'), ' '))) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(lower(trim(regexp_replace(coalesce(Payment_Method, 'Other'), '[ \t\n\r\f\x0B]+', ' ', 'g'), ' ')), ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END END AS pay,
    CASE WHEN CASE WHEN (coalesce(Customer_Gender, 'Unspecified')) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(coalesce(Customer_Gender, 'Unspecified'), ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END = 'Non Binary' THEN 'Non-binary' ELSE CASE WHEN (coalesce(Customer_Gender, 'Unspecified')) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(coalesce(Customer_Gender, 'Unspecified'), ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END END AS gender,
    coalesce(Return_Reason, 'Not Stated') AS reason,
    coalesce(Product_Name, 'Unlabeled Item') AS pname,
    coalesce(Promotion_Code, 'No Promotion Code') AS promo,
    coalesce(Customer_Rating, m.m_rating) AS rating,
    coalesce(Delivery_Days, CAST(m.m_days AS INTEGER)) AS days,
    coalesce(Customer_Age, CAST(m.m_age AS INTEGER)) AS age,
    coalesce(Inventory_Level, CAST(m.m_stock AS INTEGER)) AS stock,
    CASE WHEN Return_Flag = 'Yes' THEN 1 ELSE 0 END AS returned,
    CASE WHEN Discount_Percentage > 0 THEN 1 ELSE 0 END AS discounted,
    CASE WHEN Profit > 0 THEN 1 ELSE 0 END AS profitable,
    CAST(Order_Year AS VARCHAR) || '-' || lpad(CAST(month(Order_Date) AS VARCHAR), 2, '0') AS ym,
    month(Order_Date) AS mon
  FROM d CROSS JOIN m),
c2 AS (SELECT c.*,
    CASE WHEN age < 25 THEN '<25' WHEN age BETWEEN 25 AND 34 THEN '25-34' WHEN age BETWEEN 35 AND 49 THEN '35-49' WHEN age >= 50 THEN '50+' ELSE 'Unknown' END AS age_group,
    CASE WHEN days <= 1 THEN 'Next Day / Express' WHEN days BETWEEN 2 AND 4 THEN 'Standard' WHEN days >= 5 THEN 'Delayed' ELSE 'Unknown' END AS speed,
    CASE WHEN stock < 30 THEN 'Low Stock' ELSE 'Adequate' END AS stock_status,
    CASE WHEN rating >= 4 THEN 'Positive' WHEN rating = 3 THEN 'Neutral' WHEN rating <= 2 THEN 'Negative' ELSE 'No Review' END AS rating_class
  FROM c)
SELECT age_group AS Age_Group, CAST(ROUND(sum(Sales_Amount), 2) AS DOUBLE) AS revenue, CAST(count(DISTINCT Customer_ID) AS BIGINT) AS customer_count,
  (CASE WHEN (CAST(((SELECT sum(Sales_Amount) FROM c2)) * 100 AS HUGEINT)) IS NULL OR (CAST(((SELECT sum(Sales_Amount) FROM c2)) * 100 AS HUGEINT)) = 0 THEN 0.0 ELSE (CASE WHEN (CAST(((SELECT sum(Sales_Amount) FROM c2)) * 100 AS HUGEINT)) IS NULL OR (CAST(((SELECT sum(Sales_Amount) FROM c2)) * 100 AS HUGEINT)) = 0 OR (CAST((sum(Sales_Amount)) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE sign(CAST((sum(Sales_Amount)) * 100 AS HUGEINT)) * sign(CAST(((SELECT sum(Sales_Amount) FROM c2)) * 100 AS HUGEINT)) * ((2 * abs(CAST((sum(Sales_Amount)) * 100 AS HUGEINT)) * 10000 + abs(CAST(((SELECT sum(Sales_Amount) FROM c2)) * 100 AS HUGEINT))) // (2 * abs(CAST(((SELECT sum(Sales_Amount) FROM c2)) * 100 AS HUGEINT)))) / 100.0 END) END) AS share_pct FROM c2 GROUP BY age_group
