-- Expected result of standardize_gender, for DuckDB over the source tables registered as views.
WITH d AS (SELECT DISTINCT * FROM order_lines)
SELECT Transaction_ID, CASE WHEN CASE WHEN (Customer_Gender) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(Customer_Gender, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END = 'Non Binary' THEN 'Non-binary' ELSE CASE WHEN (Customer_Gender) IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(Customer_Gender, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') END END AS Customer_Gender FROM d
