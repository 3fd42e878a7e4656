-- Expected result of value_counts, for DuckDB over the source tables registered as views.
SELECT 'Customer_Gender' AS column_name, Customer_Gender AS value, CAST(count(*) AS BIGINT) AS count FROM order_lines GROUP BY Customer_Gender
UNION ALL SELECT 'Payment_Method', Payment_Method, CAST(count(*) AS BIGINT) FROM order_lines GROUP BY Payment_Method
