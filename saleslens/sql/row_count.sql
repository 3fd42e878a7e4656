-- Expected result of row_count, for DuckDB over the source tables registered as views.
SELECT CAST(count(*) AS BIGINT) AS rows FROM order_lines
