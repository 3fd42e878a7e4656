-- Expected result of title_case_labels, for DuckDB over the source tables registered as views.
WITH d AS (SELECT DISTINCT * FROM order_lines)
SELECT Transaction_ID, CASE WHEN (City) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(City, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END AS City, CASE WHEN (Product_Category) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(Product_Category, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END AS Product_Category, CASE WHEN (Order_Status) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(Order_Status, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END AS Order_Status FROM d
