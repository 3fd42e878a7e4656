-- Expected result of label_group_totals, for DuckDB over the source tables registered as views.
WITH d AS (SELECT DISTINCT * FROM order_lines),
li AS (SELECT row_number() OVER () AS line_id, d.* FROM d),
g AS (SELECT DISTINCT group_name, column_name, label FROM label_groups),
kv AS (
  SELECT line_id, Sales_Amount, 'Payment_Method' AS column_name, CASE lower(trim(regexp_replace(coalesce(Payment_Method, 'Other'), '[ \t\n\r\f\x0B]+', ' ', 'g'), ' ')) WHEN 'debitcard' THEN 'Debit Card' WHEN 'paypal' THEN 'PayPal' WHEN 'upi' THEN 'UPI' ELSE CASE WHEN (lower(trim(regexp_replace(coalesce(Payment_Method, 'Other'), '[ \t\n\r\f\x0B]+', ' ', 'g'), ' '))) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(lower(trim(regexp_replace(coalesce(Payment_Method, 'Other'), '[ \t\n\r\f\x0B]+', ' ', 'g'), ' ')), ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END END AS value FROM li
  UNION ALL SELECT line_id, Sales_Amount, 'Return_Reason', coalesce(Return_Reason, 'Not Stated') FROM li
  UNION ALL SELECT line_id, Sales_Amount, 'Product_Name', coalesce(Product_Name, 'Unlabeled Item') FROM li
  UNION ALL SELECT line_id, Sales_Amount, 'Product_Category', CASE WHEN (Product_Category) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(Product_Category, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END FROM li
  UNION ALL SELECT line_id, Sales_Amount, 'Region', CASE WHEN (CASE WHEN CASE WHEN (Region) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(Region, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END = 'Nrw' THEN 'North Rhine-Westphalia' WHEN CASE WHEN (Region) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(Region, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END = 'North East' THEN 'Northeast' ELSE CASE WHEN (Region) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(Region, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END END) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(CASE WHEN CASE WHEN (Region) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(Region, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END = 'Nrw' THEN 'North Rhine-Westphalia' WHEN CASE WHEN (Region) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(Region, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END = 'North East' THEN 'Northeast' ELSE CASE WHEN (Region) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(Region, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END END, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END FROM li
  UNION ALL SELECT line_id, Sales_Amount, 'Sales_Channel', Sales_Channel FROM li
  UNION ALL SELECT line_id, Sales_Amount, 'Shipping_Method', Shipping_Method FROM li
  UNION ALL SELECT line_id, Sales_Amount, 'Customer_Segment', Customer_Segment FROM li
  UNION ALL SELECT line_id, Sales_Amount, 'Country', Country FROM li
  UNION ALL SELECT line_id, Sales_Amount, 'City', City FROM li
  UNION ALL SELECT line_id, Sales_Amount, 'Customer_Gender', Customer_Gender FROM li
  UNION ALL SELECT line_id, Sales_Amount, 'Order_Status', Order_Status FROM li
  UNION ALL SELECT line_id, Sales_Amount, 'Promotion_Code', Promotion_Code FROM li
  UNION ALL SELECT line_id, Sales_Amount, 'Product_ID', Product_ID FROM li),
hits AS (SELECT DISTINCT g.group_name, kv.line_id, kv.Sales_Amount FROM kv JOIN g ON g.column_name = kv.column_name AND g.label = kv.value),
per AS (SELECT group_name, count(*) AS n, sum(Sales_Amount) AS rev FROM hits GROUP BY group_name),
names AS (SELECT DISTINCT group_name FROM g), t AS (SELECT sum(Sales_Amount) AS tot FROM d)
SELECT names.group_name, CAST(coalesce(per.n, 0) AS BIGINT) AS lines, CAST(ROUND(coalesce(per.rev, 0), 2) AS DOUBLE) AS revenue,
  (CASE WHEN (CAST((t.tot) * 100 AS HUGEINT)) IS NULL OR (CAST((t.tot) * 100 AS HUGEINT)) = 0 THEN 0.0 ELSE (CASE WHEN (CAST((t.tot) * 100 AS HUGEINT)) IS NULL OR (CAST((t.tot) * 100 AS HUGEINT)) = 0 OR (CAST((coalesce(per.rev, 0)) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE sign(CAST((coalesce(per.rev, 0)) * 100 AS HUGEINT)) * sign(CAST((t.tot) * 100 AS HUGEINT)) * ((2 * abs(CAST((coalesce(per.rev, 0)) * 100 AS HUGEINT)) * 10000 + abs(CAST((t.tot) * 100 AS HUGEINT))) // (2 * abs(CAST((t.tot) * 100 AS HUGEINT)))) / 100.0 END) END) AS share_of_revenue_pct
FROM names LEFT JOIN per ON per.group_name = names.group_name CROSS JOIN t
